"""DataFrame helpers that add result columns and drop rows without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, to_json, xxhash64

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.plans.components import find_connected_components
from mirrorproof.plans.joins import join_lookup
from mirrorproof.plans.staging import stage


def stash_columns(frame: DataFrame, **working_cols: Column) -> DataFrame:
    """Add ``working_cols`` and give the columns of ``frame`` reserved aliases to avoid collisions."""
    return frame.select("*", *working_cols.values()).toDF(
        *_stash_aliases(frame), *working_cols
    )


def restore_columns(
    stashed: DataFrame, frame: DataFrame, **results: Column
) -> DataFrame:
    """Undo ``stash_columns`` and append ``results``, replacing input columns of the same name."""
    original_cols = [
        col(alias).alias(name)
        for alias, name in zip(_stash_aliases(frame), frame.columns)
        if name.lower() not in results
    ]
    return stashed.select(
        *original_cols, *(column.alias(name) for name, column in results.items())
    )


def with_struct_fields(frame: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    stashed = stash_columns(frame, result=struct)
    fields = stashed.schema["result"].dataType.names
    return restore_columns(
        stashed, frame, **{name: col("result")[name] for name in fields}
    )


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that is equal for rows with the same id and text."""
    return F.struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def drop_rows_by_key(
    frame: DataFrame, key: Column, keys_to_drop: DataFrame
) -> DataFrame:
    """Drop rows whose ``key`` is in ``keys_to_drop``, which has one ``key, keep_one`` row per key.

    Keys with ``keep_one`` set are deduplicated to a single row instead. Unmatched rows are not
    shuffled as long as the keys, or a Bloom filter of them, can be broadcast.
    """
    staged_keys = stage(keys_to_drop, as_table=True)
    keyed = stash_columns(frame, key=key)
    retained = join_lookup(
        keyed, staged_keys.select("key"), ["key"], "left_anti"
    ).select(*_stash_aliases(frame))
    if (
        duplicate_keys := stage(staged_keys.frame.where("keep_one").select("key"))
    ).rows:
        row_struct = F.struct(*_stash_aliases(frame))
        duplicates = join_lookup(keyed, duplicate_keys, ["key"], "left_semi")
        deduplicated = duplicates.groupBy("key").agg(
            min_by(row_struct, to_json(row_struct)).alias("row")
        )
        retained = retained.union(deduplicated.select("row.*"))
    return restore_columns(retained, frame)


def with_connected_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component, class_id, class_size`` to a staged ``df`` with ``id`` and ``node`` columns.

    Rows are in the same equivalence class if their nodes are equal or connected through ``edges``,
    each of which links a ``node`` to a ``root`` node. ``component`` is a representative node of the
    class, and ``class_id`` is its minimum id.
    """
    with_components = join_lookup(
        df, find_connected_components(edges, "node", "root"), ["node"], "left"
    )
    with_components = with_components.withColumn(
        "component", coalesce("component", "node")
    )
    class_stats = with_components.groupBy("component").agg(
        *aliased_columns(class_id="min(id)", class_size="count(*)")
    )
    return join_lookup(
        with_components, class_stats.where("class_size > 1"), ["component"], "left"
    ).select(
        *df.columns,
        "component",
        *aliased_columns(
            class_id="coalesce(class_id, id)", class_size="coalesce(class_size, 1L)"
        ),
    )


def _stash_aliases(frame: DataFrame) -> list[str]:
    return [f"_given_{i}" for i in range(len(frame.columns))]
