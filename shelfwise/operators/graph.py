"""Connected components with DataFrames, and the grouping jobs built on them.

``connected_components`` runs the alternating large-star / small-star
iteration (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014) on an edge DataFrame.  Each round is a few aggregations and joins on
the node id; it needs O(log n) rounds, and every round's edges are
checkpointed to the session's checkpoint folder so lineage stays short and
a lost executor recomputes one round, not the whole history.

Groups are never turned into all their pairs: members of a group are linked
to the group's smallest member, which connects them just the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import text as tx
from shelfwise.operators.joins import join_totals
from shelfwise.session import checkpoint_root


def _symmetric(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("_m"))
    out = join_totals(e.where(F.col("dst") > F.col("src")), m, "src") \
        .select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    return _symmetric(out)


def _small_star(e: DataFrame) -> DataFrame:
    low = e.where(F.col("dst") <= F.col("src"))
    m = low.groupBy("src").agg(F.min("dst").alias("_m"))
    spokes = join_totals(low, m, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    centre = m.select("src", F.col("_m").alias("dst"))
    return _symmetric(spokes.unionByName(centre))


def _is_star_forest(e: DataFrame) -> bool:
    """True when every component is a star around its smallest node: no node
    has two smaller neighbours, and no node with a larger neighbour (a
    centre) has a smaller one."""
    down = e.where(F.col("dst") < F.col("src"))
    centres = down.select(F.col("dst").alias("src")).distinct()
    if not down.join(centres, "src", "left_semi").isEmpty():
        return False
    return down.groupBy("src").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, component) for every node on an edge, where component is the
    smallest node id of its connected component.  ``edges`` has ``src`` and
    ``dst`` of one orderable type."""
    checkpoint_root(edges.sparkSession)
    e = _symmetric(edges).checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = _small_star(_large_star(e)).checkpoint()
    else:
        if not _is_star_forest(e):
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    return e.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("component")) \
        .withColumnRenamed("src", "node")


def _star_edges(members: DataFrame, group_cols: list[str], node: str,
                ignore_case_and_accents: bool = False) -> DataFrame:
    """Link every member of a group to the group's smallest member.

    The smallest member per exact key is a hash aggregate; when keys compare
    ignoring case and accents, only those per-spelling minima are merged
    under the collation.  Members join back on the exact key.
    """
    exact = members.groupBy(*group_cols).agg(F.min(node).alias("_rep"))
    if ignore_case_and_accents:
        keys = [tx.ci(c).alias(f"_g{i}") for i, c in enumerate(group_cols)]
        merged = exact.groupBy(*keys).agg(F.min("_rep").alias("_rep"))
        exact = exact.select(*group_cols, *keys).join(merged, [f"_g{i}" for i in range(len(group_cols))]) \
            .select(*group_cols, "_rep")
    return join_totals(members, exact, *group_cols).where(F.col(node) != F.col("_rep")) \
        .select(F.col(node).alias("src"), F.col("_rep").alias("dst"))


def _sized(labels: DataFrame, node_name: str) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return join_totals(labels, sizes, "component").select(
        F.col("node").alias(node_name), F.col("component").alias("group_id"), "group_size")


def same_work_groups(books: DataFrame) -> DataFrame:
    """Book ids describing the same work: linked by a shared ISBN-13, or by
    equal title and authors ignoring case and accents, transitively.  Only
    groups of two or more books are listed."""
    b = books.select("book_id", "industryIdentifiers", "book_title", "book_authors")
    by_isbn = _star_edges(b.where(F.col("industryIdentifiers") != "NA"), ["industryIdentifiers"], "book_id")
    titled = b.where(~F.coalesce(tx.ci_equals("book_title", "NA"), F.lit(True))
                     & ~F.coalesce(tx.ci_equals("book_authors", "NA"), F.lit(True)))
    by_title = _star_edges(titled, ["book_title", "book_authors"], "book_id", ignore_case_and_accents=True)
    labels = connected_components(by_isbn.unionByName(by_title))
    return _sized(labels, "book_id")


def merge_editions(books: DataFrame) -> DataFrame:
    """One row per work: the editions that ``same_work_groups`` finds, or a book
    alone.  Title and authors are those of the edition with the most ratings."""
    groups = same_work_groups(books).select("book_id", F.col("group_id").alias("_group"))
    rated = F.col("averageRating").isNotNull() & (F.col("ratingsCount") > 0)
    count = F.when(rated, F.col("ratingsCount").cast("double"))
    known = F.struct(F.col("ratingsCount").isNull(), -F.col("ratingsCount").cast("long"), "book_id")
    return books.join(groups, "book_id", "left").groupBy(F.coalesce("_group", "book_id").alias("work_id")).agg(
        F.count(F.lit(1)).alias("editions"),
        F.min_by(F.struct("book_title", "book_authors"), known).alias("_shown"),
        F.min(F.when(tx.is_four_digit_year("year"), F.col("year")).try_cast("int")).alias("first_year"),
        F.coalesce(F.bool_or("isEbook"), F.lit(False)).alias("has_ebook"),
        F.coalesce(F.bool_or(~F.col("isEbook")), F.lit(False)).alias("has_physical"),
        F.sum("ratingsCount").alias("ratings_count"),
        (F.sum(count * F.col("averageRating").cast("double")) / F.sum(count)).alias("average_rating")) \
        .select("work_id", "editions", "_shown.*", "first_year", "has_ebook", "has_physical", "ratings_count", "average_rating")


def coauthor_groups(books: DataFrame) -> DataFrame:
    """Authors connected through co-written books, transitively; authors
    without co-authors form groups of one."""
    names = books.select("book_id", F.explode(F.col("authors")).alias("_raw")) \
        .select("book_id", tx.ustrip("_raw").alias("author")) \
        .where(F.col("author").isNotNull() & (F.length("author") > 0))
    edges = _star_edges(names, ["book_id"], "author")
    linked = connected_components(edges)
    everyone = names.select(F.col("author").alias("node")).distinct()
    labels = everyone.join(linked, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component"))
    return _sized(labels, "author")
