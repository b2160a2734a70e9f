"""Code lists from saved API responses: the diagnosis tree and the provider registry.

The fetched nodes are a table rather than a chain of remote requests,
so the walk is a breadth-first frontier: one join of the frontier with the nodes per tree
level, for every fetch at once. Levels are few (a code tree is shallow);
rows per level are spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

ICD_ROOT_SUFFIX = "/icd/r10/root"


class TreeError(RuntimeError):
    """A child link names no node of its fetch, or the links form a cycle."""


def tree_nodes(nodes: DataFrame) -> DataFrame:
    """One node per (fetch, url); a url stored twice in a fetch is one node."""
    best = F.max(F.struct(F.col("child"), F.col("code"), F.col("title").getField("@value").alias("title")))
    return (nodes.groupBy("fetched_at", "url").agg(best.alias("_n"))
            .select("fetched_at", "url", F.col("_n.child").alias("child"),
                    F.col("_n.code").alias("code"), F.col("_n.title").alias("title")))


def tree_walk(nodes: DataFrame, root_suffix: str = ICD_ROOT_SUFFIX) -> DataFrame:
    """Walk every fetch's tree from its root and return the reached leaves.

    A node whose ``child`` is not NULL (even an empty list) is internal and
    gives no row. A reached leaf gives one row per path to it, with its
    ``depth`` (links from the root) and ``ancestor_codes`` (codes on the
    path, root first, leaf excluded, NULL codes skipped). Leaves without a
    code or title are returned too; callers filter them. Raises
    :class:`TreeError` on a missing node or a cycle.
    """
    n = tree_nodes(nodes)
    spark = nodes.sparkSession
    frontier = (n.filter(F.col("url").endswith(root_suffix))
                .select("fetched_at", "url", F.lit(0).alias("depth"),
                        F.array().cast("array<string>").alias("path"),
                        F.array().cast("array<string>").alias("ancestor_codes")))
    node_cols = n.select("fetched_at", "url", F.struct("child", "code", "title").alias("_node"))
    leaves = []
    while True:
        level = frontier.join(node_cols, ["fetched_at", "url"], "left")
        level = level.withColumn("_cycle", F.array_contains("path", F.col("url")))
        # the checks are counted while the level is written, so a level costs one job
        obs = Observation()
        level = level.observe(obs, F.count(F.lit(1)).alias("rows"),
                              F.count_if(F.col("_node").isNull()).alias("missing"),
                              F.count_if(F.col("_cycle")).alias("cycles")).checkpoint()
        stats = obs.get
        if stats["rows"] == 0:
            break
        if stats["missing"]:
            raise TreeError(f"{stats['missing']} child links name no node of their fetch")
        if stats["cycles"]:
            raise TreeError("the child links form a cycle")
        leaves.append(level.filter(F.col("_node.child").isNull()).select(
            "fetched_at", "url", F.col("_node.code").alias("code"), F.col("_node.title").alias("title"),
            "depth", "ancestor_codes"))
        internal = level.filter(F.col("_node.child").isNotNull())
        code = F.col("_node.code")
        frontier = internal.select(
            "fetched_at",
            F.explode("_node.child").alias("url"),
            (F.col("depth") + 1).alias("depth"),
            F.concat("path", F.array("url")).alias("path"),
            F.when(code.isNull(), F.col("ancestor_codes"))
             .otherwise(F.concat("ancestor_codes", F.array(code))).alias("ancestor_codes"),
        )
    if not leaves:
        return spark.createDataFrame(
            [], "fetched_at timestamp, url string, code string, title string, depth int, ancestor_codes array<string>")
    out = leaves[0]
    for lv in leaves[1:]:
        out = out.unionByName(lv)
    return out


def coded_leaves(walked: DataFrame) -> DataFrame:
    """Leaves that carry both a code and a title."""
    return walked.filter(F.col("code").isNotNull() & F.col("title").isNotNull())


def icd_leaves_all_fetches(nodes: DataFrame) -> DataFrame:
    return coded_leaves(tree_walk(nodes))


def icd_code_paths(nodes: DataFrame) -> DataFrame:
    """Leaves of the latest fetch with their coded ancestors and depth."""
    latest = nodes.agg(F.max("fetched_at").alias("_latest"))
    last = nodes.join(latest, nodes["fetched_at"] == latest["_latest"], "left_semi")
    walked = coded_leaves(tree_walk(last))
    return walked.select(
        F.col("code").alias("icd_code"),
        F.col("depth").cast("int").alias("depth"),
        F.try_element_at("ancestor_codes", F.lit(-1)).alias("parent_code"),
        "ancestor_codes",
    )


# --------------------------------------------------------------------------
# provider registry
# --------------------------------------------------------------------------


def registry_search(index: DataFrame, state: str, city: str, limit: int = 20) -> DataFrame:
    """The first ``limit`` numbers the registry lists for a place, smallest number first."""
    return (index.filter((F.col("state") == F.lit(state)) & (F.col("city") == F.lit(city)))
            .select("number", "state", "city").orderBy("number").limit(limit))


def registry_lookup(numbers: DataFrame, details: DataFrame) -> DataFrame:
    """Detail records of the listed numbers; numbers without a record give nothing."""
    return details.join(numbers.select("number"), "number", "left_semi")


def basic_field(key: str) -> Column:
    """A value of the ``basic`` key/value list: '' when the key is absent, NULL when its value is."""
    hits = F.filter(F.col("basic"), lambda e: e.getField("key") == F.lit(key))
    return F.when(F.coalesce(F.size(hits), F.lit(0)) == 0, F.lit("")) \
            .otherwise(F.try_element_at(hits, F.lit(-1)).getField("value"))


def registry_flatten(records: DataFrame) -> DataFrame:
    """One provider row per record. A person ('NPI-1') gives their own name; any
    other type gives its authorized official's name."""
    person = F.col("enumeration_type") == F.lit("NPI-1")
    return records.select(
        F.col("number").alias("npi_id"),
        F.when(person, basic_field("first_name"))
         .otherwise(basic_field("authorized_official_first_name")).alias("first_name"),
        F.when(person, basic_field("last_name"))
         .otherwise(basic_field("authorized_official_last_name")).alias("last_name"),
        basic_field("authorized_official_title_or_position").alias("position"),
        basic_field("organization_name").alias("organisation_name"),
        basic_field("last_updated").alias("last_updated"),
        F.to_date("fetched_at").alias("refreshed_at"),
        "fetched_at",
    )


def registry_rows(index: DataFrame, details: DataFrame) -> DataFrame:
    """Flattened records of every indexed number, one per fetch of a record."""
    return registry_flatten(registry_lookup(index, details))
