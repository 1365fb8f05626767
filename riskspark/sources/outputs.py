"""Versioned output folders with atomic commits.

Each job run writes plain Parquet tables and text files to a new numbered subfolder, called an
*edition*, and commits it by writing a manifest::

    out/00000001-label/training_set/part-....parquet
    out/_manifests/00000001.json

A manifest is a full snapshot of each table's folders and the committed tags. Only the latest one is
read, however long the history is, and partial writes from an interrupted run are never visible.
Nothing is overwritten or deleted: ``Output.superseded`` lists the paths a retention policy may expire.
"""

import json
import logging
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskspark.sources import files

# Appends and upserts write only the incoming rows. Compaction runs once a table has this many small layers.
MAX_LAYERS = 16
SMALL_LAYER_BYTES = 128 * 2**20

# Number of hash buckets in an upserted table. Compaction rewrites only the affected buckets.
BUCKETS = 64

_BATCH_TAG = re.compile(r"batch-(\d+)")
_log = logging.getLogger(__name__)


class Output:
    """A snapshot of an output folder when it was opened, plus any editions committed through this instance.

    Supports a single writer and any number of readers. Each entry in ``tables`` lists its ``layers``
    (one folder per write, newest first) and its ``parts`` (a mapping from partition to folder).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._published = self._count_manifests()
        self._manifest = {"tables": {}, "tags": [], "last_batch": -1}
        if self._published:
            self._manifest = json.loads(
                files.read_text(spark, self._manifest_path(self._published))
            )

    @property
    def tables(self) -> dict[str, dict]:
        return self._manifest["tables"]

    @contextmanager
    def edition(self, tag: str = "run") -> Iterator["Edition"]:
        """Open the next edition and commit it if the ``with`` block exits without an error."""
        if not re.fullmatch(r"[\w.-]+", tag):
            raise ValueError(f"A tag becomes a folder name, so it cannot be {tag!r}")
        name = f"{self._published + 1:08d}-{tag}"
        candidates = chain([name], (f"{name}.{attempt}" for attempt in count(2)))
        edition = Edition(
            self,
            next(
                folder
                for folder in candidates
                if not files.exists(self.spark, f"{self.path}/{folder}")
            ),
        )
        yield edition
        # Micro-batches arrive in order, so the last batch ID serves as a high-water mark.
        batch_match = _BATCH_TAG.fullmatch(tag)
        progress = (
            {"last_batch": int(batch_match[1])}
            if batch_match
            else {"tags": sorted({*self._manifest["tags"], tag})}
        )
        manifest = {
            **self._manifest,
            **progress,
            "tables": self.tables | edition.tables,
        }
        files.write_text(
            self.spark, self._manifest_path(self._published + 1), json.dumps(manifest)
        )
        self._manifest, self._published = manifest, self._published + 1

    def once(self, tag: str, write_fn: Callable[["Edition"], object]) -> bool:
        """Run ``write_fn`` in a new edition unless the tag is already committed. Return whether it ran."""
        if self.is_done(tag):
            return False
        with self.edition(tag) as edition:
            write_fn(edition)
        return True

    def is_done(self, tag: str) -> bool:
        """Return whether an edition with this tag has been committed."""
        batch_match = _BATCH_TAG.fullmatch(tag)
        return (
            int(batch_match[1]) <= self._manifest["last_batch"]
            if batch_match
            else tag in self._manifest["tags"]
        )

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, including: "Edition | None" = None) -> DataFrame:
        """Read a table's committed state, plus any uncommitted changes from the edition passed as ``including``."""
        return self.assemble(
            (including and including.tables.get(name)) or self._entry(name)
        )

    def location(self, name: str) -> str:
        """Return the path of the latest file or folder with this name."""
        return f"{self.path}/{self._entry(name)['layers'][0]}"

    def read_text(self, name: str) -> str:
        """Read the latest text file with this name."""
        return files.read_text(self.spark, self.location(name))

    def superseded(self) -> list[str]:
        """List table and file paths the manifest does not reference, including those left by interrupted runs."""
        referenced_paths = {
            folder
            for entry in self.tables.values()
            for folder in (*entry["layers"], *entry["parts"].values())
        }
        editions = files.child_names(self.spark, self.path, "[0-9]" * 8 + "-*")
        stored_paths = (
            f"{edition}/{name}"
            for edition in editions
            if int(edition[:8]) <= self._published
            for name in files.child_names(self.spark, f"{self.path}/{edition}", "*")
        )
        return [
            f"{self.path}/{folder}"
            for folder in stored_paths
            if folder not in referenced_paths
        ]

    def assemble(self, entry: dict) -> DataFrame:
        """Build a DataFrame from the layers and partitions of an entry in ``tables``."""
        schema = StructType.fromJson(entry["schema"])

        def read_folders(folders: Sequence[str], **options: str) -> DataFrame:
            paths = (files.escape_glob(f"{self.path}/{folder}") for folder in folders)
            df = self.spark.read.schema(schema).options(**options).parquet(*paths)
            # Spark puts partition columns last, so restore the schema's column order.
            return df if df.columns == schema.names else df.select(*schema.names)

        partition_paths = [
            f"{folder}/{partition}" for partition, folder in entry["parts"].items()
        ]
        if entry.get("keys"):
            layers = [[folder] for folder in entry["layers"]]
            return _get_latest_per_key(
                [
                    read_folders(folders)
                    for folders in (*layers, partition_paths)
                    if folders
                ],
                entry["keys"],
            )
        partition_dfs = [
            read_folders(
                [path for path in partition_paths if path.startswith(f"{folder}/")],
                basePath=f"{self.path}/{folder}",
            )
            for folder in sorted(set(entry["parts"].values()))
        ]
        return reduce(
            DataFrame.unionByName, partition_dfs or [read_folders(entry["layers"])]
        )

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise FileNotFoundError(
                f"Nothing named {name} has been published in {self.path}"
            )
        return self.tables[name]

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:08d}.json"

    def _count_manifests(self) -> int:
        """Count manifests by exponential search. Versions are consecutive, so no directory listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


class Edition:
    """An uncommitted output version. Each table write method returns its input rows, read back from storage.

    Adding rows to an existing table raises ``ValueError`` before anything is written if the schemas do not match.
    """

    def __init__(self, output: Output, folder: str):
        self.output = output
        self.folder = folder
        self.path = f"{output.path}/{folder}"
        self.tables: dict[str, dict] = {}

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the entire table with ``df``."""
        self.tables[name] = self._write(name, df, partition_by)
        return self.output.assemble(self.tables[name])

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to the table. Small layers are compacted periodically; large ones are never rewritten."""
        previous_entry = self._earlier(name, rows)
        new_entry = self._write(name, rows)
        layers, small_layers = new_entry["layers"] + previous_entry[
            "layers"
        ], previous_entry.get("small", [])
        if len(small_layers) >= MAX_LAYERS:
            compacted_entry = self._write(
                f"{name}.merged",
                self.output.assemble({**new_entry, "layers": small_layers}).hint(
                    "rebalance"
                ),
            )
            layers, small_layers = [
                layer for layer in layers if layer not in small_layers
            ] + compacted_entry["layers"], self._if_small(compacted_entry)
        self.tables[name] = {
            **new_entry,
            "layers": layers,
            "small": small_layers + self._if_small(new_entry),
        }
        return self.output.assemble(new_entry)

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Insert or replace rows by key. The input must have one row per key; key matching is null-safe."""
        previous_entry = {**self._earlier(name, rows), "keys": list(keys)}
        new_entry = self._write(name, rows)
        if len(previous_entry["layers"]) >= MAX_LAYERS:
            previous_entry = self._folded(name, previous_entry)
        self.tables[name] = {
            **new_entry,
            **previous_entry,
            "layers": new_entry["layers"] + previous_entry["layers"],
        }
        return self.output.assemble(new_entry)

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_col: str
    ) -> DataFrame:
        """Replace only the partitions present in ``rows``, as in a dynamic partition overwrite."""
        previous_entry = self._earlier(name, rows)
        new_entry = self._write(name, rows, [partition_col])
        self.tables[name] = {
            **new_entry,
            "parts": previous_entry["parts"] | self._parts(name, partition_col),
        }
        return self.output.assemble(new_entry)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, such as fitted parameters."""
        files.write_text(self.output.spark, self.reserve(name), text)

    def report(self, name: str, lines: Sequence[str]) -> None:
        """Write a text report and log it."""
        text = "".join(f"{line}\n" for line in lines)
        self.write_text(name, text)
        _log.info("%s/%s\n%s", self.path, name, text)

    def reserve(self, name: str) -> str:
        """Register a file or folder in this edition and return the path for the caller to write to."""
        self.tables[name] = {"layers": [f"{self.folder}/{name}"], "parts": {}}
        return f"{self.path}/{name}"

    def _earlier(self, name: str, rows: DataFrame) -> dict:
        """Validate ``rows`` against the table's schema and return its committed entry (empty for a new table)."""
        if name not in self.output:
            return {"layers": [], "parts": {}}
        entry = self.output.tables[name]
        existing_fields, incoming_fields = (
            {field.simpleString() for field in schema}
            for schema in (StructType.fromJson(entry["schema"]), rows.schema)
        )
        if existing_fields != incoming_fields:
            raise ValueError(
                f"{name} in {self.output.path} has the columns {sorted(existing_fields - incoming_fields)},"
                f" where the new rows have {sorted(incoming_fields - existing_fields)}"
            )
        return entry

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> dict:
        rows.write.parquet(
            f"{self.path}/{name}", partitionBy=list(partition_by) or None
        )
        return {
            "layers": [f"{self.folder}/{name}"],
            "parts": {},
            "schema": rows.schema.jsonValue(),
        }

    def _parts(self, name: str, partition_col: str) -> dict[str, str]:
        partitions = files.child_names(
            self.output.spark, f"{self.path}/{name}", f"{partition_col}=*"
        )
        return dict.fromkeys(partitions, f"{self.folder}/{name}")

    def _if_small(self, entry: dict) -> list[str]:
        (folder,) = entry["layers"]
        return (
            [folder]
            if files.size(self.output.spark, f"{self.output.path}/{folder}")
            < SMALL_LAYER_BYTES
            else []
        )

    def _folded(self, name: str, entry: dict) -> dict:
        """Compact upsert layers into the affected hash buckets and return the new entry. Other buckets are not read."""
        bucket = F.pmod(F.xxhash64(*entry["keys"]), F.lit(BUCKETS)).alias("key_bucket")
        changes_df = self.output.assemble({**entry, "keys": None, "parts": {}})
        affected_buckets = {
            f"key_bucket={bucket_id}"
            for (bucket_id,) in changes_df.select(bucket).distinct().collect()
        }
        partitions = {
            partition: folder
            for partition, folder in entry["parts"].items()
            if partition in affected_buckets
        }
        compacted_df = (
            self.output.assemble({**entry, "parts": partitions})
            .select("*", bucket)
            .hint("rebalance", "key_bucket")
        )
        self._write(f"{name}.merged", compacted_df, ["key_bucket"])
        return {
            **entry,
            "layers": [],
            "parts": entry["parts"] | self._parts(f"{name}.merged", "key_bucket"),
        }


def _get_latest_per_key(layers: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key. ``layers`` must be ordered newest first."""
    if len(layers) == 1:
        return layers[0]
    layers_with_age = [
        layer.withColumn("_age", F.lit(age)) for age, layer in enumerate(layers)
    ]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_age"))
    ranked_df = reduce(DataFrame.unionByName, layers_with_age).withColumn(
        "_place", row_number
    )
    return ranked_df.filter(F.col("_place") == 1).drop("_age", "_place")
