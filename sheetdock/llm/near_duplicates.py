"""Group near-duplicate documents using an inverted-index join on MinHash signatures.

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is indexed by the coordinate-value pairs (tokens) of its signature. With tokens ordered
   rarest first, two nodes with enough collisions share a token within their prefixes, so only the
   prefix is indexed. Most prefixes consist entirely of unique tokens, and those nodes are pruned
   here. So are nodes with too many unique shingles, such as pages that only share a template.
3. Nodes that share posting lists are bucketed into cells of bounded size, where tasks count
   collisions and verify edges on the full shingle sets. Every cell of a large group is compared
   with the group's first node, which connects a group of near duplicates in linear time.
4. Posting lists that still span several cells and components are resolved exactly. A lossless
   filter on length and on the rarest shingles splits their nodes into shorter lists, so templated
   documents are compared only if they share a rare value. Within each list, cells with a node
   outside the largest component are compared with the list's other cells. Tasks return spanning
   forests, never all pairs.

Text is lowercased (A to Z only) and split on ASCII whitespace. A text that is null or has no words
matches nothing. Rows that share an id count as separate documents, and a null id is a group's
smallest only if all its ids are null. Texts are read in full regardless of length. Other columns
are ignored, or passed through unchanged where input rows are returned. Empty input produces an
empty result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetdock.llm.columns import to_keyed_rows, row_key, text_or_empty
from sheetdock.llm.components import connected_components
from sheetdock.llm.minhash import (
    SimilarityConfig,
    link_block,
    list_shingles,
    rank_common_shingles,
    sign,
)
from sheetdock.llm.steps import Steps, bucket_count, store_result, sum_column
from sheetdock.operators.joins import join_summary

# Cells and tasks are sized in shingles; each document adds this fixed overhead to its own count.
DOCUMENT_WEIGHT = 300
CELL_WEIGHT = 200_000
# A posting list with less than this fraction of the weight of the cells it spans gets its own cells.
THIN_SHARE = 0.25
# Shingles with a document frequency above FEW_HOLDERS are ranked inside the tasks. At most
# MOST_COMMON such shingles are sent to each task.
FEW_HOLDERS = 64
MOST_COMMON = 1 << 18


def _first_key(name: str) -> Column:
    return F.min_by(name, F.struct(F.col(f"{name}.doc_id").isNull(), name)).alias(name)


def _build_shared_prefixes(
    steps: Steps, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the shared tokens in each ``node``'s ``prefix``, dropping nodes that have none."""
    tokens = nodes.select("node", F.explode("signature").alias("token"))
    shared_tokens = steps.store(tokens.groupBy("token").count().where("count > 1"))
    tokens_by_rarity = F.sort_array(
        F.collect_list(F.struct("count", "token"))
    ).token.alias("tokens")
    shared_prefix_length = similarity.prefix_length - (
        similarity.coordinates - F.size("tokens")
    )
    prefix = F.slice("tokens", 1, F.greatest(shared_prefix_length, F.lit(0)))
    prefixes = tokens.join(shared_tokens, "token").groupBy("node").agg(tokens_by_rarity)
    return prefixes.select("node", prefix.alias("prefix")).where("size(prefix) > 0")


def _explode_shingles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    return members.select("node", "text").mapInArrow(
        partial(list_shingles, similarity=similarity), "node bigint, shingle bigint"
    )


def _filter_link_candidates(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members with enough non-unique shingles to possibly meet the similarity threshold."""
    shingles = _explode_shingles(members, similarity)
    shingle_counts = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("node").alias("node")
    )
    unique_counts = (
        shingle_counts.where("n = 1").groupBy("node").agg(F.count("*").alias("n_own"))
    )
    n_shared = F.col("n_shingles") - F.coalesce("n_own", F.lit(0))
    with_counts = members.drop("text").join(unique_counts, "node", "left")
    return with_counts.where(similarity.is_reached(n_shared, F.col("n_shingles")))


def _build_postings(
    steps: Steps, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node``, ``weight`` and the list's ``head`` for each ``token`` with several nodes."""
    weight = (F.col("n_shingles") + DOCUMENT_WEIGHT).alias("weight")
    candidates = _filter_link_candidates(members, similarity)
    postings = steps.store(
        candidates.select("node", weight, F.explode("prefix").alias("token"))
    )
    list_stats = postings.groupBy("token").agg(
        F.min("node").alias("head"), F.count("*").alias("length")
    )
    return steps.store(
        join_summary(postings, list_stats.where("length > 1").drop("length"), ["token"])
    )


def _with_salted_cells(
    members: DataFrame, group_cols: list[str], cell_weight: int
) -> DataFrame:
    """Add ``cell``, salting each group into as many cells as its total weight requires."""
    n_cells = F.ceil(F.sum("weight") / cell_weight).alias("n_cells")
    salt = F.pmod(F.xxhash64("node"), F.col("n_cells"))
    with_cell_counts = join_summary(
        members, members.groupBy(*group_cols).agg(n_cells), group_cols
    )
    return with_cell_counts.withColumn("cell", F.xxhash64(*group_cols, salt))


def _compare(
    steps: Steps,
    seats: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    cell_weight: int,
) -> DataFrame:
    """Link similar nodes that ``seats`` assigns to the same comparison group (``table``).

    Groups are packed into blocks by cumulative weight, and blocks are assigned to tasks
    round-robin. Hash partitioning either one would cause skew, with several full groups in one task.
    """
    seats = steps.store(seats.select("table", "node", "component", "weight"))
    total_weight = sum_column(seats, "weight")
    n_blocks = bucket_count(steps.spark, total_weight, cell_weight)
    group_weights = seats.groupBy("table").agg(F.sum("weight").alias("weight"))
    group_blocks = steps.running_total(group_weights, "weight", ["table"]).selectExpr(
        "table", f"int((total - weight) div {total_weight // n_blocks + 1}) AS block"
    )
    block_nodes = (
        seats.join(group_blocks, "table")
        .select("block", "node", "component")
        .distinct()
    )
    n_tasks = min(n_blocks, int(steps.spark.conf.get("spark.sql.shuffle.partitions")))
    texts = block_nodes.join(members.select("node", "prefix", "text"), "node")
    blocks = texts.repartitionById(n_tasks, "block").groupBy("block")
    return blocks.applyInArrow(
        lambda block: link_block(block, similarity), "node bigint, root bigint"
    )


def _rank_tokens(
    steps: Steps, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the suffix length, ``rest``, for each ``node`` and ``token``.

    The suffix length counts the node's shared shingles that are at least as frequent as the token.

    Near duplicates all contain the same frequent shingles, so a join would produce a row per
    document and shingle. Frequent shingles are instead ranked in the task that holds the text,
    which drops tokens whose suffix is too short for a match. All other shingles are joined to
    their counts.
    """
    shingle_aggs = F.count("*").alias("n_holders"), F.bit_xor(F.xxhash64("node")).alias(
        "token"
    )
    shingle_counts = (
        _explode_shingles(members, similarity).groupBy("shingle").agg(*shingle_aggs)
    )
    shared_shingles = steps.store(shingle_counts.where("n_holders > 1"))
    is_common = F.col("n_holders") > max(
        FEW_HOLDERS, sum_column(shared_shingles, "n_holders") // MOST_COMMON
    )
    rank_batches = partial(
        rank_common_shingles,
        similarity=similarity,
        common=shared_shingles.where(is_common).toArrow(),
    )
    split_shingles = members.select("node", "text").mapInArrow(
        rank_batches,
        "node bigint, n_common bigint, token array<bigint>, rest array<bigint>, rare array<bigint>",
    )
    split_shingles = steps.store(split_shingles)

    frequency_window = Window.partitionBy("node").orderBy(F.desc("n_holders"), "token")
    suffix_length = (F.col("n_common") + F.count("*").over(frequency_window)).alias(
        "rest"
    )
    rare_shingles = split_shingles.select(
        "node", "n_common", F.explode("rare").alias("shingle")
    )
    ranked = (
        rare_shingles.join(shared_shingles, "shingle")
        .select("node", "token", suffix_length)
        .distinct()
    )
    return ranked.union(
        split_shingles.select("node", F.inline(F.arrays_zip("token", "rest")))
    )


def _build_rare_shingle_postings(
    steps: Steps, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build ``token`` and ``node`` postings such that any two similar members share a list.

    The overlap of two sets is bounded by either one's suffix length (``rest``) at their rarest
    shared shingle. A member is therefore indexed under a shingle only if its suffix is long enough
    to match the list's smallest anchor, where an anchor is a member whose own suffix is long enough
    to match a set of its size. Shingles that occur in exactly the same nodes, such as those of one
    phrase, share a token.
    """
    ranked = _rank_tokens(steps, members, similarity)
    with_sizes = ranked.join(members.select("node", "n_shingles"), "node")
    suffix_length = F.col("rest")
    size = F.col("n_shingles")
    prefixes = steps.store(with_sizes.where(similarity.is_reached(suffix_length, size)))

    anchors = prefixes.where(
        similarity.is_reached(suffix_length, 2 * size - suffix_length)
    )
    min_anchor_sizes = anchors.groupBy("token").agg(F.min(size).alias("smallest"))
    can_link = similarity.is_reached(
        suffix_length, size + F.col("smallest") - suffix_length
    )
    postings = join_summary(prefixes, min_anchor_sizes, ["token"])
    return postings.where((size >= F.col("smallest")) & can_link).select(
        "token", "node"
    )


def _filter_unresolved_postings(
    steps: Steps, postings: DataFrame, cells: DataFrame
) -> DataFrame:
    """Keep posting lists that span several cells and components, deduplicated by member set."""
    cell_postings = steps.store(postings.select("token", "node").join(cells, "node"))
    is_unresolved = (F.min("cell") != F.max("cell")) & (
        F.min("component") != F.max("component")
    )
    digest = F.array(*(F.bit_xor(F.xxhash64(F.lit(seed), "node")) for seed in (0, 1)))
    list_stats = cell_postings.groupBy("token").agg(
        is_unresolved.alias("open"), digest.alias("digest")
    )
    unresolved_tokens = (
        list_stats.where("open").groupBy("digest").agg(F.min("token").alias("token"))
    )
    return steps.store(
        join_summary(cell_postings, unresolved_tokens, ["token"], "left_semi").drop(
            "cell"
        )
    )


def _assign_cells(steps: Steps, postings: DataFrame, cell_weight: int) -> DataFrame:
    """Assign each posting a ``cell``, isolating large components so other nodes are colocated.

    A group's posting lists share its cells, so each pair of cells is compared once for all of them.
    A list spread sparsely over those cells would force them all to be compared, so it is bucketed
    separately.
    """
    nodes = postings.drop("token").distinct()
    component_flags = nodes.groupBy("component").agg(
        (F.sum("weight") > cell_weight).alias("large")
    )
    subgroup = F.when(F.col("large"), F.col("component")).otherwise(-1)
    nodes = steps.store(
        join_summary(nodes, component_flags, ["component"]).withColumn("side", subgroup)
    )
    cells = steps.store(_with_salted_cells(nodes, ["home", "side"], cell_weight))
    postings = steps.store(postings.join(cells.select("node", "side", "cell"), "node"))

    cell_totals = cells.groupBy("cell").agg(F.sum("weight").alias("whole"))
    token_cell_weights = (
        postings.groupBy("token", "cell")
        .agg(F.sum("weight").alias("part"))
        .join(cell_totals, "cell")
    )
    is_sparse = (F.sum("part") < THIN_SHARE * F.sum("whole")).alias("thin")
    postings = steps.store(
        join_summary(
            postings, token_cell_weights.groupBy("token").agg(is_sparse), ["token"]
        )
    )
    sparse_postings = _with_salted_cells(
        postings.where("thin"), ["token", "side"], cell_weight
    )
    columns = ["token", "cell", "node", "component", "weight"]
    return steps.store(
        postings.where("NOT thin")
        .select(*columns)
        .union(sparse_postings.select(*columns))
    )


def _candidate_cell_pairs(postings: DataFrame) -> DataFrame:
    """Return each list's cell pairs where one cell has a node outside the list's largest component."""
    component_sizes = postings.groupBy("token", "component").count()
    largest_component = F.max(F.struct("count", "component")).component.alias("largest")
    unresolved_cells = join_summary(
        postings, component_sizes.groupBy("token").agg(largest_component), ["token"]
    )
    unresolved_cells = (
        unresolved_cells.where("component != largest")
        .select("token", "cell")
        .distinct()
    )
    other_cells = postings.select("token", F.col("cell").alias("other")).distinct()
    pair_cols = F.least("cell", "other").alias("a"), F.greatest("cell", "other").alias(
        "b"
    )
    return unresolved_cells.join(other_cells, "token").select(*pair_cols).distinct()


def _find_components(
    steps: Steps,
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    cell_weight: int,
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is connected to a smaller node."""
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    members = steps.store(
        _build_shared_prefixes(steps, nodes, similarity)
        .join(nodes.select("node", "key", "n_shingles"), "node")
        .join(texts, "key")
        .dropDuplicates(["key"])
    )
    postings = _build_postings(steps, members, similarity)
    node_groups = postings.groupBy("node", "weight").agg(F.min("head").alias("home"))

    cells = steps.store(_with_salted_cells(node_groups, ["home"], cell_weight))
    group_heads = cells.select("cell", F.col("home").alias("node")).distinct()
    group_heads = group_heads.join(cells.select("node", "weight"), "node")
    assignments = cells.select("cell", "node", "weight").union(
        group_heads.select("cell", "node", "weight")
    )
    assignments = assignments.withColumns(
        {"table": F.col("cell"), "component": F.col("node")}
    )
    roots = connected_components(
        steps, _compare(steps, assignments, members, similarity, cell_weight)
    )

    cells = cells.join(roots, "node", "left").withColumn(
        "component", F.coalesce("root", "node")
    )
    cells = cells.drop("n_cells", "root")
    unresolved = _filter_unresolved_postings(steps, postings, cells)
    if unresolved.isEmpty():
        return roots

    unresolved_members = members.join(
        unresolved.select("node").distinct(), "node", "left_semi"
    )
    unresolved = _filter_unresolved_postings(
        steps,
        _build_rare_shingle_postings(steps, unresolved_members, similarity),
        cells,
    )
    unresolved = _assign_cells(steps, unresolved, cell_weight)
    comparison_groups = _candidate_cell_pairs(unresolved).selectExpr(
        "xxhash64(a, b) AS table", "explode(array_distinct(array(a, b))) AS cell"
    )
    assignments = comparison_groups.join(unresolved.drop("token").distinct(), "cell")
    edges = _compare(steps, assignments, members, similarity, cell_weight)
    return connected_components(steps, roots.union(edges))


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, cell_weight: int
) -> DataFrame:
    """Return each document's ``key``, ``n_shingles`` and ``first``, its group's canonical key."""
    with Steps(docs.sparkSession) as steps:
        signatures = docs.select(
            row_key().alias("key"), text_or_empty().alias("text")
        ).mapInArrow(
            partial(sign, similarity=similarity),
            "key struct<doc_id: bigint, text_hash: bigint>, n_shingles bigint, digest binary,"
            " signature array<bigint>",
        )
        signatures = steps.store(signatures)
        nodes = signatures.where("n_shingles > 0").groupBy("digest", "n_shingles")
        nodes = nodes.agg(_first_key("key"), F.first("signature").alias("signature"))
        nodes = steps.store_numbered(nodes, "node")

        roots = _find_components(steps, docs, nodes, similarity, cell_weight)
        nodes = nodes.join(roots, "node", "left").select(
            "digest",
            F.col("key").alias("first"),
            F.coalesce("root", "node").alias("root"),
        )
        canonical_keys = nodes.groupBy("root").agg(_first_key("first"))
        canonical_keys = join_summary(nodes.drop("first"), canonical_keys, ["root"])
        grouped = signatures.select("key", "n_shingles", "digest").join(
            canonical_keys, "digest", "left"
        )
        return store_result(
            grouped.select(
                "key", "n_shingles", F.coalesce("first", "key").alias("first")
            )
        )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_weight: int = CELL_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the connected component's smallest id.

    Each task holds a small multiple of ``cell_weight`` shingles.
    """
    groups = _assign_duplicate_groups(docs, similarity, cell_weight)
    return groups.select(
        "key.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_weight: int = CELL_WEIGHT,
) -> DataFrame:
    """Keep the row with the smallest id in each group. Identical rows are deduplicated too."""
    canonical_keys = (
        _assign_duplicate_groups(docs, similarity, cell_weight)
        .where("key = first")
        .select("key")
    )
    canonical_rows = to_keyed_rows(docs, row_key()).join(
        canonical_keys, "key", "left_semi"
    )
    return canonical_rows.dropDuplicates(["key"]).select("row.*")
