"""Load items from JSON array files, which, unlike calls, have no `seq` to order them.

A file is ordered immediately after the store's latest call at the time of its first load, and after all earlier
files. This position is recorded under the file's content fingerprint before any item is stored. As a result, no
`seq` is consumed, and reloading a file is idempotent even if it has been renamed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    xxhash64,
)

from opsframe.operators.joins import lookup_join
from opsframe.operators.ordering import number_rows
from opsframe.plans.products.calls import KEY_COLUMNS, decode_bodies
from opsframe.plans.products.store import ProductStore
from opsframe.scratch import materialize, stage
from opsframe.sinks.merge import filter_new_rows
from opsframe.sources.json_arrays import SPLIT_BYTES, read_json_arrays

REFUSE, QUARANTINE = "refuse", "quarantine"


def load_item_files(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    broken_json: str = REFUSE,
    split_bytes: int = SPLIT_BYTES,
) -> ProductStore:
    """Load the files at `input_path` into a store in filename order, keeping each file's last item per key.

    Invalid items are quarantined individually, with their byte offset as `seq`. Malformed JSON fails the entire
    load, unless `broken_json` is "quarantine", in which case the malformed entry is quarantined too.
    """
    if broken_json not in (REFUSE, QUARANTINE):
        raise ValueError(f"broken_json must be {REFUSE!r} or {QUARANTINE!r}")
    entries = read_json_arrays(spark, input_path, split_bytes).withColumnRenamed(
        "offset", "seq"
    )
    load_calls = entries.withColumns(
        {"call_type": lit("load"), "checksum": xxhash64("seq", "body")}
    )
    decoded_calls = stage(decode_bodies(load_calls, "file", "checksum"))
    if broken_json == REFUSE and (
        malformed := decoded_calls.filter("reason = 'not_json'")
        .select("file", "seq")
        .first()
    ):
        raise ValueError(
            f"not a JSON array: {malformed.file} is broken after byte {malformed.seq}"
        )

    store = ProductStore(spark, store_path)
    file_positions = _record_files(store, decoded_calls)
    valid = lookup_join(
        decoded_calls.filter(isnull("reason")), file_positions, ["file"]
    ).drop("file", "checksum")
    latest = valid.groupBy(*KEY_COLUMNS, "file_no").agg(
        max_by(struct(*valid.columns), "seq").alias("item")
    )
    sequenced = (
        latest.select("item.*").withColumn("seq", col("after_seq")).drop("after_seq")
    )
    invalid = decoded_calls.filter(isnotnull("reason")).drop("file", "checksum")
    store.load(materialize(sequenced.unionByName(invalid, allowMissingColumns=True)))
    return store


def _record_files(store: ProductStore, entries: DataFrame) -> DataFrame:
    """Register new files by content fingerprint and return each `file` with its `after_seq` and `file_no`."""
    fingerprint = concat_ws(
        ":", count("*"), F.sum(col("checksum").cast("decimal(28,0)"))
    ).alias("content")
    files = materialize(entries.groupBy("file").agg(fingerprint))
    new_files = filter_new_rows(
        store.loaded_files,
        files.groupBy("content").agg(F.max("file").alias("file")),
        ["content"],
    )
    numbered = number_rows(
        new_files, ["file"], "file_no", start=store.loaded_files.read().count() + 1
    )
    store.loaded_files.append(
        numbered.withColumn("after_seq", lit(store.last_seq()).cast("long"))
    )
    return files.join(store.loaded_files.read().drop("file"), "content").drop("content")
