"""The gold directory that holds the latest raw document under a fixed file name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.sources.filesystem import Location
from kerbline.sources.tables import Table

DOCUMENT_NAME = "posicao_ultimo.json"


@dataclass(frozen=True)
class LatestSnapshot:
    """A published document, with a single-row source metadata table in a sibling directory."""

    spark: SparkSession
    path: str

    @property
    def document_path(self) -> str:
        """The path of the file that consumers read."""
        return f"{self.path}/{DOCUMENT_NAME}"

    @property
    def source(self) -> Table:
        """The bronze path, hour and arrival time of the published document."""
        return Table(self.spark, f"{self.path}_Origem", schemas.LATEST_SOURCE)

    def publish(self, document: DataFrame) -> None:
        """Overwrite the published file with the exact payload bytes of a single-row DataFrame."""
        content = F.col("payload").cast("binary")
        row = document.select(
            "file_path", *schemas.HOUR, "modified_at", content
        ).toArrow()
        Location(self.spark, self.document_path).write_bytes(row["payload"][0].as_py())
        source_df = self.spark.createDataFrame(
            row.drop_columns("payload"), schemas.LATEST_SOURCE
        )
        self.source.replace(source_df)

    def read(self) -> DataFrame:
        """Read the source metadata and ``payload``. The result is empty until the first publish."""
        payload = F.lit("")
        if self.source.exists():
            # Spark returns no rows for an empty file.
            file_df = self.spark.read.format("binaryFile").load(self.document_path)
            payload = F.coalesce(
                file_df.select(F.col("content").cast("string")).scalar(), payload
            )
        return self.source.read_or_empty().withColumn("payload", payload)
