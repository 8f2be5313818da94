"""Near-duplicate detection with bottom-k MinHash sketches.

1. Documents with identical shingle sets are linked up front and collapsed to one representative.
2. Sketch values go into an inverted index. Similar sketches differ in few values, so only each
   sketch's rarest values are indexed (prefix filtering). This keeps boilerplate from producing long
   posting lists.
3. Posting lists that share a leader (their most typical document) form a candidate block, which is
   split into tiles of bounded size. Within a tile, pairwise similarity is estimated from the union
   sketch. Only documents that still have a candidate match are joined to their text and verified
   against the full shingle sets.
4. A large block is first compared within random cells, which connects a large cluster of near
   duplicates at linear cost. Documents left outside the main component are then compared with the
   rest of the block, unless ``set_bounds`` proves that they have too much unique text to match.

No posting list is truncated and no link is lost, yet candidate pairs are never materialised as
rows: each tile returns at most one edge per document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokework.llm.bottom_k import SKETCH_SCHEMA, JaccardSimilarity
from spokework.llm.components import connected_components, with_component_id
from spokework.llm.scratch import (
    Materializer,
    filter_by_ids,
    select_id_and_text,
    scratch,
    ensure_materialized,
    repartition_small_input,
    stored,
)
from spokework.llm.set_bounds import prune_unlinkable_members
from spokework.operators.lookup import LookupTable

# A document occupies one slot in a cell, plus one more per this many shingles.
_SHINGLES_PER_SLOT = 2048


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    cell_size: int = 256,
) -> DataFrame:
    """Group documents into connected components under ``similarity``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept``
    (whether the row has that id) for each row. Other input columns are ignored. A text that is null
    or has no words has no shingles and is never linked. A row with a null id is never linked either,
    and is kept with a null component. Rows with the same id are treated as copies of one document.
    ``cell_size`` sets how many documents a task compares at a time and does not affect the result.
    """
    texts = ensure_materialized(select_id_and_text(docs))
    with scratch(docs.sparkSession) as materialize:
        with scratch(docs.sparkSession) as materialize_temp:
            sketches = materialize_temp(
                repartition_small_input(texts).mapInArrow(
                    similarity.sketch, SKETCH_SCHEMA
                )
            )
            set_sizes = materialize(sketches.select("doc_id", "n_shingles"))
            representatives, exact_duplicates = _collapse_exact_duplicates(
                sketches, materialize
            )
        members = materialize(
            _build_candidate_blocks(
                _build_prefix_index(representatives, similarity, materialize),
                materialize,
            )
        )
        member_ids = LookupTable(members.select("doc_id").distinct(), ["doc_id"])

        def filter_to_members(df: DataFrame) -> DataFrame:
            # Hint a sort-merge join: Spark badly underestimates the size of the tiles, and of
            # these rows once decompressed.
            return materialize(
                member_ids.attach(df, "left_semi", unique=True).distinct()
            ).hint("merge")

        candidate_texts, sketches = filter_to_members(texts), filter_to_members(
            representatives.select("doc_id", "sketch")
        )

        def find_edges(tiles: DataFrame) -> DataFrame:
            with_sketches = _partition_by_tile(tiles.join(sketches, "doc_id"))
            screened = materialize(
                with_sketches.mapInArrow(
                    similarity.screen, with_sketches.drop("sketch").schema
                )
            )
            with_texts = _partition_by_tile(screened.join(candidate_texts, "doc_id"))
            return with_texts.mapInArrow(
                similarity.verify, "doc_id long, component_id long"
            )

        cell_counts = members.groupBy("leader").agg(
            _cells(F.sum(_slot_count()), cell_size).alias("cells")
        )
        members = members.join(materialize(cell_counts), "leader")
        components = connected_components(
            find_edges(_build_random_tiles(members)), materialize
        )

        large_blocks = materialize(
            with_component_id(members.where("cells > 1"), components)
        )
        if (
            not large_blocks.isEmpty()
            and not (
                layout := materialize(_plan_tile_layout(large_blocks, cell_size))
            ).isEmpty()
        ):
            unresolved = large_blocks.join(layout, "leader", "left_semi")
            remaining = materialize(
                prune_unlinkable_members(
                    unresolved, candidate_texts, similarity, materialize
                )
            )
            tiles = _build_remaining_tiles(
                remaining, materialize(_plan_tile_layout(remaining, cell_size))
            )
            components = _merge_components(
                components, connected_components(find_edges(tiles), materialize)
            )

        labelled = with_component_id(
            set_sizes, _merge_components(exact_duplicates, components)
        )
        return stored(
            labelled.withColumn(
                "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return the rows of ``docs`` kept by ``find_near_duplicate_groups``, with all columns."""
    duplicates = find_near_duplicate_groups(docs, similarity).where(~F.col("kept"))
    return filter_by_ids(docs, duplicates, "left_anti")


def _collapse_exact_duplicates(
    sketches: DataFrame, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document per shingle set, and its duplicates with their ``component_id``."""
    fingerprint_cols = ["sum", "check", "n_shingles"]
    linkable = sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    representatives = materialize(
        linkable.groupBy(*fingerprint_cols).agg(
            F.min("doc_id").alias("doc_id"),
            F.any_value("sketch").alias("sketch"),
            F.count("*").alias("copies"),
        )
    )
    canonical_ids = representatives.where("copies > 1").select(
        *fingerprint_cols, F.col("doc_id").alias("component_id")
    )
    duplicates = linkable.join(canonical_ids, fingerprint_cols).select(
        "doc_id", "component_id"
    )
    duplicates = duplicates.where("doc_id > component_id").groupBy("doc_id")
    return representatives, materialize(
        duplicates.agg(F.min("component_id").alias("component_id"))
    )


def _build_prefix_index(
    sketches: DataFrame, similarity: JaccardSimilarity, materialize: Materializer
) -> DataFrame:
    """Build an inverted index from each sketch's rarest ``value`` entries to their documents.

    ``own_values`` counts the sketch values unique to a document. A matching document can lack at
    most ``d`` of a sketch's values, so under a global ordering of values, the first value that a
    matching pair shares is among the first ``d + 1`` of each sketch.
    """
    postings = sketches.select(
        "doc_id", "n_shingles", F.explode("sketch").alias("value")
    )
    shared_values = materialize(
        postings.groupBy("value").count().where(F.col("count") > 1)
    )
    rarity_window = Window.partitionBy("doc_id").orderBy("count", "value")
    full_window = rarity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_unique = F.least("n_shingles", F.lit(similarity.k)) - F.count("*").over(
        full_window
    )
    ranked = postings.join(shared_values, "value").withColumns(
        {
            "own_values": n_unique,
            "rarer": n_unique + F.row_number().over(rarity_window) - 1,
        }
    )
    max_differing = F.expr(
        f"n_shingles * {100 - similarity.percent} div {similarity.percent}"
    )
    prefixes = ranked.where(
        F.col("rarer") <= F.least(max_differing, F.lit(similarity.slack))
    )
    return materialize(prefixes.select("value", "doc_id", "n_shingles", "own_values"))


def _build_candidate_blocks(
    postings: DataFrame, materialize: Materializer
) -> DataFrame:
    """Group documents by each posting list's ``leader``, its member with the fewest unique values."""
    leader = F.min(F.struct("own_values", "doc_id"))["doc_id"].alias("leader")
    leaders = (
        postings.groupBy("value")
        .agg(leader, F.count("*").alias("length"))
        .where("length > 1")
    )
    return (
        postings.join(materialize(leaders), "value")
        .select("leader", "doc_id", "n_shingles")
        .distinct()
    )


def _build_random_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per small block; hash large blocks into cells twice, with the leader in each."""
    n_cells = F.col("cells")
    assigned_cells = (
        F.when(n_cells == 1, F.array(F.lit(0)))
        .when(F.col("doc_id") == F.col("leader"), F.sequence(F.lit(0), 2 * n_cells - 1))
        .otherwise(
            F.array(_hash_to_cell(n_cells, 1), n_cells + _hash_to_cell(n_cells, 2))
        )
    )
    return members.withColumn("cell", F.explode(assigned_cells)).select(
        "doc_id",
        "n_shingles",
        F.col("doc_id").alias("component_id"),
        F.xxhash64("leader", "cell").alias("tile"),
        F.col("doc_id").alias("side"),
    )


def _plan_tile_layout(members: DataFrame, cell_size: int) -> DataFrame:
    """For each block with multiple components, return its largest (``main``) component and the
    number of cells needed for the documents ``inside`` and ``outside`` it."""
    component_sizes = members.groupBy("leader", "component_id").agg(
        F.sum(_slot_count()).alias("places")
    )
    layout = component_sizes.groupBy("leader").agg(
        F.max(F.struct("places", "component_id"))["component_id"].alias("main"),
        _cells(F.max("places"), cell_size).alias("inside"),
        _cells(F.sum("places") - F.max("places"), cell_size).alias("outside"),
    )
    return layout.where("outside > 0")


def _build_remaining_tiles(members: DataFrame, layout: DataFrame) -> DataFrame:
    """Build tiles covering every pair in a block with a document outside the main component.

    Documents outside that component are assigned to the first cells. Each of those cells forms one
    tile by itself and one with every other cell.
    """
    n_inside, n_outside, cell, other_cell = map(
        F.col, ("inside", "outside", "cell", "other")
    )
    is_inside = F.col("component_id") == F.col("main")
    assigned_cell = F.when(is_inside, n_outside + _hash_to_cell(n_inside, 3)).otherwise(
        _hash_to_cell(n_outside, 3)
    )
    n_paired_cells = F.when(is_inside, n_outside).otherwise(n_outside + n_inside)
    with_cells = members.join(layout, "leader").withColumn("cell", assigned_cell)
    return with_cells.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_paired_cells - 1))
    ).select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.xxhash64(
            "leader", F.least(cell, other_cell), F.greatest(cell, other_cell)
        ).alias("tile"),
        F.when(cell == other_cell, F.col("doc_id")).otherwise(cell).alias("side"),
    )


def _merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel ``components`` using ``merges``, which groups its component ids, and union the two."""
    remapped = components.join(
        merges.toDF("component_id", "lower"), "component_id", "left"
    )
    return merges.union(remapped.select("doc_id", F.coalesce("lower", "component_id")))


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "doc_id")


def _slot_count() -> Column:
    return F.expr(f"1 + n_shingles div {_SHINGLES_PER_SLOT}")


def _cells(n_slots: Column, cell_size: int) -> Column:
    return F.ceil(n_slots / cell_size)


def _hash_to_cell(n_cells: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), n_cells)
