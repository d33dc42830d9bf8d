"""The bronze layer: raw documents, exactly as received from the feed.

Two kinds of file can coexist in it, and both are read into a single DataFrame of documents:

* *loose* files hold one document each. A collector writes them to ``dt=/hh=`` partitions.
* *packs* are compacted Parquet files of many documents, each with its path, arrival time and UTF-8
  text. Jobs write these because millions of small files are slow to list and open. A pack is stored
  in its hourly partition, or in ``mixed/`` if it spans several hours.

Old date partitions can be *retired* to a sibling directory, which batch jobs still read but streams
do not monitor.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from kerbline import schemas
from kerbline.errors import MissingInputError
from kerbline.functions.clock import instant_to_local
from kerbline.functions.paths import extract_path_partitions
from kerbline.scratch import materialize_with_metrics
from kerbline.sources.filesystem import Location
from kerbline.sources.loose_files import LooseFiles
from kerbline.sources.tables import MAX_NAMED_PARTITIONS, Table, AffectedPartitions
from kerbline.toolkit.frames import conform_to_schema
from kerbline.toolkit.joins import join_null_safe

_STREAMED_FILES = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ORIGINS = (
    "name string, file_path string, modified_at timestamp_ntz, poll_id bigint, feed string, "
    "dt string, hh string"
)
_MIXED = "mixed"
_BEFORE_JSON_SUFFIX = r"(?s)\A.*?(?=(?:\.json)?\z)"
_EMPTY_OR_DOT_SEGMENT = r"(?:^|/)\.{0,2}(?:/|\z)"

# A document can be megabytes long, and Spark decodes up to 4,096 rows of a row group at once.
_PACK_WRITE_OPTIONS = {
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
    "parquet.enable.dictionary#payload": "false",
}

# Two poll responses can arrive in the same second and therefore share a path.
_DOCUMENT_KEY = ("file_path", "poll_id")


def stream_options(max_files_per_batch: int) -> dict[str, str]:
    """Return file stream options. By default Spark ignores files a week older than the newest."""
    return {"maxFilesPerTrigger": str(max_files_per_batch), "maxFileAge": "36500d"}


@dataclass(frozen=True)
class Bronze:
    """A directory of raw documents.

    Its readers return ``file_path`` (relative to the root), ``modified_at`` (local time),
    ``payload``, the ``poll_id`` and ``feed`` of ingested polls, and the ``dt`` and ``hh`` partition
    values parsed from the path.
    """

    spark: SparkSession
    path: str

    @property
    def mixed_path(self) -> str:
        """The directory for packs that are not partitioned by hour."""
        return f"{self.path}/{_MIXED}"

    @property
    def retired_path(self) -> str:
        """The directory for date partitions that streams no longer monitor."""
        return f"{self.path}.retired"

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return Location(self.spark, self.path).exists()

    def read(self, hours: AffectedPartitions | None = None) -> DataFrame:
        """Read all documents, or prune the listing and scan to the partitions in ``hours``.

        Loose files nested under another hour's partition are included in a read of their own hour
        only after :meth:`record_strays` has indexed their directory.
        """
        self._require()
        documents = reduce(
            DataFrame.unionByName, self._loose(hours), self._packed(hours)
        )
        return documents if hours is None else hours.restrict(documents)

    def read_stream(self, max_files_per_batch: int) -> DataFrame:
        """Stream documents as files arrive. Each path is read once, so files must be complete.

        Unlike :meth:`read`, this uses Spark's file source, which skips loose files that are empty
        or have a path segment starting with ``_`` or ``.``.
        """
        self._require()

        def make_reader() -> DataStreamReader:
            return self.spark.readStream.options(**stream_options(max_files_per_batch))

        loose_reader = make_reader().options(
            pathGlobFilter="*.json", recursiveFileLookup=True
        )
        file_uri = F.url_decode(
            F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
        )
        root_pattern = re.escape(
            Location(self.spark, self.path).absolute_path().rstrip("/")
        )
        loose_df = loose_reader.load(self.path, "binaryFile", _STREAMED_FILES).select(
            F.regexp_replace(file_uri, rf"^[^/]*(?://[^/]*)?{root_pattern}/", "").alias(
                "name"
            ),
            F.col("modificationTime").alias("modified"),
            "content",
        )
        return self._as_documents(loose_df).unionByName(
            _read_packs(make_reader(), [self.path])
        )

    def add(self, documents: DataFrame, hours: AffectedPartitions | None = None) -> int:
        """Append documents not already packed or restored here as packs, and return their count.

        Pass ``hours`` to avoid an extra scan if the documents' partitions are already known.
        """
        new_df = _with_path_partitions(
            conform_to_schema(documents, schemas.PACKED_DOCUMENTS)
        )
        if self.exists():
            hours = hours or AffectedPartitions(new_df, schemas.HOUR)
            for existing in (self._packed(hours), self._origins.read_partitions(hours)):
                new_df = join_null_safe(
                    new_df, hours.restrict(existing), _DOCUMENT_KEY, "left_anti"
                )
        return Table(self.spark, self.path, partition_by=schemas.HOUR).append(
            new_df, **_PACK_WRITE_OPTIONS
        )

    def unpack(self, documents: DataFrame) -> dict[str, int]:
        """Idempotently restore documents as loose files, skipping those already packed here.

        The file name of an ingested poll includes its id, so polls from the same second do not
        collide. The original path, arrival time and poll details go to a metadata table that is
        joined on read. A document is ``refused`` if its path could escape the root directory or
        conflicts with a different file.
        """
        documents = _with_path_partitions(
            conform_to_schema(documents, schemas.PACKED_DOCUMENTS)
        )
        if self.exists():
            documents = join_null_safe(
                documents, self._packed(), _DOCUMENT_KEY, "left_anti"
            )
        else:
            Location(self.spark, self.path).make_folder()
        row_num = F.row_number().over(
            Window.partitionBy(*_DOCUMENT_KEY).orderBy("modified_at", "payload")
        )
        suffix = F.concat_ws(
            "",
            F.concat(F.lit("~poll"), F.col("poll_id").cast("string")),
            F.when(row_num > 1, F.format_string("~%d", row_num)),
        )
        name = F.regexp_replace(
            "file_path", _BEFORE_JSON_SUFFIX, F.concat(F.lit("$0"), suffix)
        )
        valid_df = documents.filter(~F.col("file_path").rlike(_EMPTY_OR_DOT_SEGMENT))
        files = valid_df.withColumns(
            {"name": name, "content": F.col("payload").cast("binary")}
        )
        write_results, counts = materialize_with_metrics(
            LooseFiles.below(self.spark, self.path).write(files.drop("payload")),
            restored=F.count_if("stored"),
        )
        self._origins.replace(
            conform_to_schema(write_results.filter("stored"), _ORIGINS)
        )
        return {**counts, "refused": documents.count() - counts["restored"]}

    def record_strays(self) -> None:
        """Index the directories of loose files that are not at their canonical partition path."""
        if loose_dfs := self._loose():
            folder = F.regexp_replace("file_path", r"/[^/]*\z", "").alias("folder")
            folders = (
                reduce(DataFrame.unionByName, loose_dfs)
                .select(folder, *schemas.HOUR)
                .dropna()
            )
            is_misplaced = F.col("folder") != F.format_string(
                "dt=%s/hh=%s", *schemas.HOUR
            )
            self._strays.replace(folders.filter(is_misplaced).distinct())

    def retire(self, cutoff: datetime.date) -> int:
        """Move date partitions before ``cutoff`` to :attr:`retired_path` and return their count."""
        date_partitions = [
            name
            for name in Location(self.spark, self.path).children()
            if re.fullmatch(r"dt=\d{4}-\d\d-\d\d", name)
            and name < f"dt={cutoff.isoformat()}"
        ]
        for day in date_partitions:
            Location(self.spark, f"{self.path}/{day}").merge_into(
                f"{self.retired_path}/{day}"
            )
        return len(date_partitions)

    @property
    def _origins(self) -> Table:
        return Table(self.spark, f"{self.path}.restored", _ORIGINS, schemas.HOUR)

    @property
    def _strays(self) -> Table:
        return Table(
            self.spark, f"{self.path}.strays", "folder string, dt string, hh string"
        )

    def _require(self) -> None:
        if not self.exists():
            raise MissingInputError(f"no bronze folder at {self.path}")

    def _roots(self) -> list[str]:
        return [
            p
            for p in (self.path, self.retired_path)
            if Location(self.spark, p).exists()
        ]

    def _loose(self, hours: AffectedPartitions | None = None) -> list[DataFrame]:
        """Read loose documents covering at least ``hours``, one DataFrame per root that has any."""
        pruning = {}
        if hours is not None and hours.folders is not None:
            misplaced = hours.restrict(self._strays.read_or_empty()).take(
                MAX_NAMED_PARTITIONS + 1
            )
            if len(misplaced) <= MAX_NAMED_PARTITIONS:
                folder_filter = partial(_may_contain_hours, frozenset(hours.folders))
                pruning = {
                    "enters": folder_filter,
                    "also": [row.folder for row in misplaced],
                }
        dfs = (
            LooseFiles.below(self.spark, r).read(self.spark, **pruning)
            for r in self._roots()
        )
        return [self._as_documents(files, hours) for files in dfs if files is not None]

    def _as_documents(
        self, files: DataFrame, hours: AffectedPartitions | None = None
    ) -> DataFrame:
        origins = (
            self._origins.read_partitions(hours)
            if hours
            else self._origins.read_or_empty()
        )
        documents = files.join(origins, "name", "left").select(
            F.coalesce("file_path", "name").alias("file_path"),
            F.coalesce("modified_at", instant_to_local(F.col("modified"))).alias(
                "modified_at"
            ),
            F.col("content").cast("string").alias("payload"),
            "poll_id",
            "feed",
        )
        return _with_path_partitions(documents)

    def _packed(self, hours: AffectedPartitions | None = None) -> DataFrame:
        """Read packed documents covering at least ``hours``."""
        folders = self._roots()
        if hours is not None and hours.folders is not None:
            subfolders = [_MIXED, *hours.folders]
            folders = [
                f
                for root in folders
                for f in Location(self.spark, root).existing(subfolders)
            ]
        return _read_packs(self.spark.read, folders)


def _read_packs(
    reader: DataFrameReader | DataStreamReader, folders: list[str]
) -> DataFrame:
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    return _with_path_partitions(
        reader.schema(schemas.PACKED_DOCUMENTS).parquet(*folders)
    )


def _may_contain_hours(hour_folders: Collection[str], folder: str) -> bool:
    """Return whether a full or partial partition path could match one of ``hour_folders``."""
    segments = {segment[:3]: segment for segment in folder.split("/")}
    if "dt=" in segments and "hh=" in segments:
        return f"{segments['dt=']}/{segments['hh=']}" in hour_folders
    return "dt=" not in segments or any(
        hour.startswith(f"{segments['dt=']}/") for hour in hour_folders
    )


def _with_path_partitions(documents: DataFrame) -> DataFrame:
    return documents.withColumns(extract_path_partitions(F.col("file_path")))
