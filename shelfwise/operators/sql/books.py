"""Reference SQL for the queries that build book rows from the landing.

They share one flatten-and-clean step, so the statements are composed
from the fragments below rather than repeated.
"""

# Characters stripped as white space (Unicode White_Space plus U+001C..U+001F).
WS = r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def num(x: str) -> str:
    s = strip(x)
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(regexp_replace({s}, '^([^.eE]*\\.[0-9]{{18}})[0-9]+', '\\1') AS DECIMAL(38,18)) END)")


def count(x: str) -> str:
    return f"TRY_CAST(round({num(x)}, 0) AS INTEGER)"


def amount(x: str) -> str:
    return f"TRY_CAST(round({num(x)}, 2) AS DECIMAL(10,2))"


def flag(x: str) -> str:
    return f"coalesce(lower({x}) = 'true', false)"


def clean_title(x: str) -> str:
    return strip(f"replace(replace(replace(replace({x}, '#', ''), '''', ''), '\"', ''), '...', '')")


def clean_subtitle(x: str) -> str:
    return strip(f"replace(replace(replace({clean_title(x)}, '(', ''), ')', ''), '-', '')")


def clean_description(x: str) -> str:
    d = f"replace(replace(replace(replace(replace({x}, '#', ''), '\"', ''), '...', ''), '[', ''), ']', '')"
    return f"trim(trim(trim({strip(d)}, ''''), '*'), '-')"


HAS_ID = f"coalesce(length({strip('id')}) > 0, false)"

RAW_COLUMNS = f"""
  {strip('id')} AS book_id,
  coalesce(search_key, 'NA') AS search_key,
  coalesce(volumeInfo.title, 'NA') AS book_title,
  coalesce(volumeInfo.subtitle, 'NA') AS book_subtitle,
  coalesce(array_to_string(volumeInfo.authors, ', '), 'NA') AS book_authors,
  coalesce(volumeInfo.publisher, 'NA') AS publisher,
  coalesce(volumeInfo.description, 'NA') AS book_description,
  coalesce(list_filter(volumeInfo.industryIdentifiers, lambda i: i.type = 'ISBN_13')[1].identifier, 'NA')
    AS industryIdentifiers,
  {flag('volumeInfo.readingModes.text')} AS text_readingModes,
  {flag('volumeInfo.readingModes.image')} AS image_readingModes,
  {count('volumeInfo.pageCount')} AS pageCount,
  coalesce(array_to_string(volumeInfo.categories, ', '), 'NA') AS categories,
  coalesce(volumeInfo.language, 'NA') AS language,
  coalesce(volumeInfo.imageLinks.thumbnail, 'NA') AS imageLinks,
  {count('volumeInfo.ratingsCount')} AS ratingsCount,
  {amount('volumeInfo.averageRating')} AS averageRating,
  coalesce(saleInfo.country, 'NA') AS country,
  coalesce(saleInfo.saleability, 'NA') AS saleability,
  {flag('saleInfo.isEbook')} AS isEbook,
  {amount('saleInfo.listPrice.amount')} AS amount_listPrice,
  coalesce(saleInfo.listPrice.currencyCode, 'NA') AS currencyCode_listPrice,
  {amount('saleInfo.retailPrice.amount')} AS amount_retailPrice,
  coalesce(saleInfo.retailPrice.currencyCode, 'NA') AS currencyCode_retailPrice,
  coalesce(saleInfo.buyLink, 'NA') AS buyLink,
  coalesce(substring(volumeInfo.publishedDate, 1, 4), 'NA') AS year,
  volumeInfo.authors AS authors"""

STORED = """
  substring(book_id, 1, 50) AS book_id, substring(search_key, 1, 50) AS search_key,
  substring(BT, 1, 500) AS book_title, BS AS book_subtitle, book_authors,
  substring(PB, 1, 500) AS publisher, BD AS book_description, industryIdentifiers,
  text_readingModes, image_readingModes, pageCount, categories,
  substring(language, 1, 20) AS language, imageLinks, ratingsCount, averageRating,
  substring(country, 1, 20) AS country, substring(saleability, 1, 50) AS saleability, isEbook,
  amount_listPrice, substring(currencyCode_listPrice, 1, 20) AS currencyCode_listPrice,
  amount_retailPrice, substring(currencyCode_retailPrice, 1, 20) AS currencyCode_retailPrice,
  buyLink, year, authors"""
STORED = (STORED.replace("BT", clean_title("book_title")).replace("BS", clean_subtitle("book_subtitle"))
          .replace("PB", "replace(publisher, '\"', '')").replace("BD", clean_description("book_description")))


def books_from(relation: str, order: str) -> str:
    """Books from a relation of volume rows: first row per trimmed id in ``order``."""
    return f"""
SELECT {STORED} FROM (
  SELECT {RAW_COLUMNS} FROM (
    SELECT * FROM ({relation}) v WHERE {HAS_ID}
    QUALIFY row_number() OVER (PARTITION BY {strip('id')} ORDER BY {order}) = 1))"""


RECORD_ORDER = "fetched_at, search_id, start_index, item_pos, record_id"
DISTINCT_RECORDS = "SELECT * FROM volume_records QUALIFY row_number() OVER (PARTITION BY record_id) = 1"

FLATTEN_VOLUME_RECORDS = f"SELECT record_id, {RAW_COLUMNS} FROM volume_records WHERE {HAS_ID}"

CLEAN_TEXT_FIELDS = f"""
SELECT record_id, {clean_title('book_title')} AS book_title, {clean_subtitle('book_subtitle')} AS book_subtitle,
       {clean_description('book_description')} AS book_description, replace(publisher, '"', '') AS publisher
FROM ({FLATTEN_VOLUME_RECORDS})"""

KEEP_FIRST_ARRIVAL = f"""
SELECT {strip('id')} AS book_id, record_id FROM volume_records WHERE {HAS_ID}
QUALIFY row_number() OVER (PARTITION BY {strip('id')} ORDER BY {RECORD_ORDER}) = 1"""

REJECTED_VOLUME_RECORDS = f"""
SELECT DISTINCT record_id, search_id, 'missing_id' AS reason FROM volume_records WHERE NOT {HAS_ID}"""

LOAD_BOOKS_FROM_RECORDS = books_from("SELECT * FROM volume_records", RECORD_ORDER)

LATEST_BOOKS = books_from("SELECT * FROM volume_records", "fetched_at DESC, record_id DESC")

APPEND_NEW_BOOKS = f"""
SELECT * FROM catalog_books
UNION ALL
SELECT * FROM ({LOAD_BOOKS_FROM_RECORDS}) b WHERE b.book_id NOT IN (SELECT book_id FROM catalog_books)"""

UPSERT_BOOKS_LATEST = f"""
SELECT * FROM ({LATEST_BOOKS})
UNION ALL
SELECT * FROM catalog_books WHERE book_id NOT IN (SELECT book_id FROM ({LATEST_BOOKS}))"""

LOAD_NEW_ARRIVALS = books_from(
    f"SELECT * FROM volume_records WHERE {strip('id')} NOT IN (SELECT book_id FROM catalog_books)",
    "arrived_at, record_id")

STREAM_BOOKS_FROM_RECORDS = books_from("SELECT * FROM volume_records", "arrived_at, record_id")

_PRICED = f"""
SELECT {strip('id')} AS book_id, fetched_at, record_id,
       {amount('saleInfo.retailPrice.amount')} AS price,
       coalesce(saleInfo.retailPrice.currencyCode, 'NA') AS currency
FROM ({DISTINCT_RECORDS}) WHERE {HAS_ID}"""

PRICE_CHANGES = f"""
SELECT book_id, fetched_at AT TIME ZONE 'UTC' AS changed_at, old_price, price AS new_price, currency FROM (
  SELECT *, lag(price) OVER (PARTITION BY book_id ORDER BY fetched_at, record_id) AS old_price
  FROM ({_PRICED}) WHERE price IS NOT NULL)
WHERE old_price IS NOT NULL AND old_price <> price"""

_TRACKED = f"""
SELECT {strip('id')} AS book_id, fetched_at, record_id,
       {clean_title("coalesce(volumeInfo.title, 'NA')")} AS t,
       {amount('saleInfo.listPrice.amount')} AS l,
       {amount('saleInfo.retailPrice.amount')} AS r,
       {count('volumeInfo.ratingsCount')} AS c
FROM ({DISTINCT_RECORDS}) WHERE {HAS_ID}"""

BOOKS_HISTORY = f"""
WITH x AS (
  SELECT *, lag(t) OVER w AS pt, lag(l) OVER w AS pl, lag(r) OVER w AS pr, lag(c) OVER w AS pc,
         row_number() OVER w AS rn
  FROM ({_TRACKED}) WINDOW w AS (PARTITION BY book_id ORDER BY fetched_at, record_id)),
s AS (
  SELECT * FROM x WHERE rn = 1 OR t IS DISTINCT FROM pt OR l IS DISTINCT FROM pl
                     OR r IS DISTINCT FROM pr OR c IS DISTINCT FROM pc),
v AS (
  SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY fetched_at, record_id) AS INTEGER)
           AS version, fetched_at AS valid_from, t, l, r, c FROM s)
SELECT book_id, version, valid_from AT TIME ZONE 'UTC' AS valid_from,
       lead(valid_from) OVER (PARTITION BY book_id ORDER BY version) AT TIME ZONE 'UTC' AS valid_to,
       lead(valid_from) OVER (PARTITION BY book_id ORDER BY version) IS NULL AS is_current,
       t AS book_title, l AS amount_listPrice, r AS amount_retailPrice, c AS ratingsCount
FROM v"""

_COMPARED = ["book_title", "book_subtitle", "book_authors", "publisher", "book_description",
             "industryIdentifiers", "text_readingModes", "image_readingModes", "pageCount",
             "categories", "language", "imageLinks", "ratingsCount", "averageRating", "country",
             "saleability", "isEbook", "amount_listPrice", "currencyCode_listPrice",
             "amount_retailPrice", "currencyCode_retailPrice", "buyLink", "year"]

_DIFFS = ", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in _COMPARED)

COMPARE_BATCH_TO_CATALOG = f"""
SELECT coalesce(b.book_id, s.book_id) AS book_id,
       CASE WHEN s.book_id IS NULL THEN 'new' WHEN b.book_id IS NULL THEN 'missing'
            WHEN len(list_filter([{_DIFFS}], lambda x: x IS NOT NULL)) > 0 THEN 'changed'
            ELSE 'unchanged' END AS status,
       CASE WHEN b.book_id IS NOT NULL AND s.book_id IS NOT NULL
            THEN list_filter([{_DIFFS}], lambda x: x IS NOT NULL) ELSE [] END AS changed_columns
FROM ({LATEST_BOOKS}) b FULL OUTER JOIN catalog_books s ON b.book_id = s.book_id"""


# --- Loads from landed JSON pages -------------------------------------------

# DuckDB structure of one volume item; every leaf is read as text.
ITEM_STRUCTURE = (
    '[{"id": "VARCHAR", "volumeInfo": {"title": "VARCHAR", "subtitle": "VARCHAR", '
    '"authors": ["VARCHAR"], "publisher": "VARCHAR", "publishedDate": "VARCHAR", '
    '"description": "VARCHAR", "industryIdentifiers": [{"type": "VARCHAR", "identifier": "VARCHAR"}], '
    '"readingModes": {"text": "VARCHAR", "image": "VARCHAR"}, "pageCount": "VARCHAR", '
    '"categories": ["VARCHAR"], "language": "VARCHAR", "imageLinks": {"thumbnail": "VARCHAR"}, '
    '"ratingsCount": "VARCHAR", "averageRating": "VARCHAR"}, '
    '"saleInfo": {"country": "VARCHAR", "saleability": "VARCHAR", "isEbook": "VARCHAR", '
    '"listPrice": {"amount": "VARCHAR", "currencyCode": "VARCHAR"}, '
    '"retailPrice": {"amount": "VARCHAR", "currencyCode": "VARCHAR"}, "buyLink": "VARCHAR"}}]'
)

USABLE_PAGE = ("http_status = 200 AND body IS NOT NULL AND "
               "coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)")

_PLAN = f"""
SELECT search_id, CAST(o AS INTEGER) AS start_index FROM (
  SELECT search_id, unnest(range(0, total_requested, page_size)) AS o FROM search_log
  WHERE {strip('keyword')} <> '' AND total_requested > 0 AND page_size > 0)"""

_INCOMPLETE = f"""
SELECT DISTINCT pl.search_id FROM ({_PLAN}) pl
JOIN (SELECT DISTINCT search_id FROM fetch_pages) l USING (search_id)
LEFT JOIN (SELECT DISTINCT search_id, start_index FROM fetch_pages WHERE {USABLE_PAGE}) c
  ON c.search_id = pl.search_id AND c.start_index = pl.start_index
WHERE c.search_id IS NULL"""


def page_volumes(page_filter: str = "true") -> str:
    """Items of distinct usable pages matching ``page_filter``, shaped like volume records."""
    return f"""
SELECT page_id, search_id, search_key, fetched_at, CAST(i AS INTEGER) AS item_pos,
       arr[i + 1].id AS id, arr[i + 1].volumeInfo AS volumeInfo, arr[i + 1].saleInfo AS saleInfo
FROM (SELECT *, unnest(range(CAST(coalesce(len(arr), 0) AS BIGINT))) AS i FROM (
        SELECT *, from_json(json_extract(body, '$.items'), '{ITEM_STRUCTURE}') AS arr
        FROM (SELECT DISTINCT * FROM fetch_pages) WHERE {USABLE_PAGE} AND ({page_filter})))"""


PAGE_ORDER = "fetched_at, page_id, item_pos"

LOAD_BOOKS_FROM_PAGES = books_from(page_volumes(f"search_id NOT IN ({_INCOMPLETE})"), PAGE_ORDER)

STREAM_BOOKS_FROM_PAGES = books_from(page_volumes(), PAGE_ORDER)


def refresh(keywords: list[str]) -> str:
    """Books of the latest search of each keyword (list order wins), for
    searches that are complete; searches landed as records or pages."""
    wanted = " UNION ALL ".join(f"SELECT '{k}' AS keyword, {i} AS kw_pos" for i, k in enumerate(keywords))
    chosen = f"""
SELECT search_id, w.keyword, min(kw_pos) OVER (PARTITION BY w.keyword) AS kw_pos
FROM search_log s JOIN ({wanted}) w ON s.keyword = w.keyword
QUALIFY row_number() OVER (PARTITION BY w.keyword ORDER BY submitted_at DESC, search_id DESC) = 1"""
    items = f"""
SELECT c.kw_pos, c.keyword AS search_key, v.fetched_at, v.page_id AS o2, CAST(v.item_pos AS BIGINT) AS o3,
       0 AS o4, v.id, v.volumeInfo, v.saleInfo
FROM ({page_volumes()}) v JOIN ({chosen}) c USING (search_id)
UNION ALL
SELECT c.kw_pos, c.keyword, r.fetched_at, r.start_index, r.item_pos, r.record_id, r.id, r.volumeInfo, r.saleInfo
FROM ({DISTINCT_RECORDS}) r JOIN ({chosen}) c USING (search_id)"""
    return books_from(items, "kw_pos, fetched_at, o2, o3, o4")


REFRESH_KEYWORD = refresh(["data"])
REFRESH_KEYWORD_LIST = refresh(["data", "poetry"])


# --- Hourly counts with arrival-order lateness --------------------------------

_LATENESS = """
WITH r AS (SELECT * FROM volume_records QUALIFY row_number() OVER (PARTITION BY record_id) = 1),
u AS (SELECT record_id, search_key, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
             arrived_at AT TIME ZONE 'UTC' AS arrived_at FROM r),
w AS (SELECT record_id, search_key, fetched_at, arrived_at,
             max(fetched_at) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING
                                   AND INTERVAL 1 MICROSECOND PRECEDING) - INTERVAL 2 HOUR AS watermark,
             date_trunc('hour', fetched_at) AS window_start
      FROM u),
x AS (SELECT *, coalesce(window_start + INTERVAL 1 HOUR <= watermark, false) AS late FROM w)"""

STREAM_LATE_RECORDS = _LATENESS + """
SELECT record_id, search_key, fetched_at, arrived_at, watermark FROM x WHERE late"""

STREAM_KEYWORD_HOURLY_COUNTS = _LATENESS + f"""
SELECT lower({strip('search_key')}) AS keyword, window_start, count(*) AS records
FROM x WHERE NOT late AND {strip('search_key')} <> '' GROUP BY 1, 2"""


def _field_row(name: str, path: str, typed: str) -> str:
    return (f"SELECT '{name}' AS field, count({path}) AS present, "
            f"count(*) FILTER (WHERE {path} IS NOT NULL AND {typed} IS NULL) AS bad FROM ({DISTINCT_RECORDS})")


NUMERIC_FIELD_REJECTS = "\nUNION ALL\n".join([
    _field_row("pageCount", "volumeInfo.pageCount", count("volumeInfo.pageCount")),
    _field_row("ratingsCount", "volumeInfo.ratingsCount", count("volumeInfo.ratingsCount")),
    _field_row("averageRating", "volumeInfo.averageRating", amount("volumeInfo.averageRating")),
    _field_row("listPrice.amount", "saleInfo.listPrice.amount", amount("saleInfo.listPrice.amount")),
    _field_row("retailPrice.amount", "saleInfo.retailPrice.amount", amount("saleInfo.retailPrice.amount")),
])
