"""Landing zones that expose deliveries atomically to the streaming jobs."""

from collections.abc import Iterable, Iterator
from os import PathLike
from uuid import uuid4

from pyarrow import RecordBatch
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.sources.csv_files import read_whole_files
from starloom.sources.extracts import create_file_stream_reader
from starloom.storage.location import Location

_RESTORED_PREFIX = "restored-"


class LandingZone:
    """A directory that receives Parquet extracts or CSV files and serves as a streaming source.

    A delivery is written to a temporary directory by any number of tasks, then renamed into the watched one.
    Each trigger processes all available files, so no batch contains a partial delivery. This requires a file
    system with atomic directory renames.
    """

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.watched = Location(spark, path) / "landed"
        self._unseen = Location(spark, path) / "arriving"
        self.watched.make_folder()

    def deliver_rows(self, df: DataFrame) -> None:
        """Write `df` to the landing zone as a single delivery of Parquet files."""
        temp_dir = self._unseen / uuid4().hex
        df.write.parquet(temp_dir.path)
        temp_dir.rename(self.watched / uuid4().hex)

    def rows(self, schema: StructType | str) -> DataFrame:
        """Return a streaming DataFrame over all existing and future Parquet deliveries."""
        return (
            create_file_stream_reader(self.spark)
            .schema(schema)
            .parquet(self.watched.path, recursiveFileLookup=True)
        )

    def deliver_files(self, files_df: DataFrame) -> None:
        """Restore archived (`file_path`, `file_text`) rows as CSV files, skipping files already in the landing zone.

        To support paths of any length, each file is named by the hash of its path and stores the path in a
        leading comment line.
        """
        temp_dir = self._unseen / uuid4().hex
        temp_dir.make_folder()
        uri = temp_dir.uri().replace("s3a://", "s3://", 1)

        # Spark's writers cannot set file names, so tasks write the files directly. Retries are idempotent.
        def write_files(batches: Iterable[RecordBatch]) -> Iterator[RecordBatch]:
            file_system, root = FileSystem.from_uri(uri)
            for batch in batches:
                for file in batch.to_pylist():
                    with file_system.open_output_stream(
                        f"{root}/{file['name']}", compression=None
                    ) as output:
                        output.write(file["content"])
                yield batch.select(["name"])

        output_df = files_df.select(
            F.concat(
                F.lit(_RESTORED_PREFIX), F.sha2("file_path", 256), F.lit(".csv")
            ).alias("name"),
            F.concat(F.lit("#"), F.url_encode("file_path"), F.lit("\n"), "file_text")
            .cast("binary")
            .alias("content"),
        )
        if self.watched.names():
            file_name = F.substring_index("file_path", "/", -1).alias("name")
            output_df = output_df.join(
                read_whole_files(self.spark.read, self.watched.path).select(file_name),
                "name",
                "left_anti",
            )
        output_df.mapInArrow(write_files, "name string").write.format("noop").mode(
            "append"
        ).save()
        temp_dir.rename(self.watched / uuid4().hex)

    def files(self) -> DataFrame:
        """Return a streaming DataFrame of landed CSV files. Restored files keep their original path and text."""
        is_restored = F.col("file_path").rlike(
            rf"/{_RESTORED_PREFIX}[0-9a-f]{{64}}\.csv$"
        )
        path_comment = F.substring_index("file_text", "\n", 1)
        original_values = {
            "file_path": F.url_decode(F.substr(path_comment, F.lit(2))),
            "file_text": F.substr("file_text", F.length(path_comment) + 2),
        }
        columns = {
            name: F.when(is_restored, value).otherwise(F.col(name))
            for name, value in original_values.items()
        }
        return read_whole_files(
            create_file_stream_reader(self.spark), self.watched.path
        ).withColumns(columns)
