"""Read delivered CSV, JSON Lines or Parquet files with an explicit schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_json, lit, when
from pyspark.sql.types import StructType

from clinimart.arguments import validate_choice
from clinimart.functions.text import not_blank

RAW_TEXT_COLUMN = "raw_text"
FILE_NAME_COLUMN = "file_name"

# CSV follows RFC 4180: a header line, doubled quotes, and line breaks inside quoted fields.
FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "enforceSchema": "false",
    },
    "json": {},
    "parquet": {},
}
LINE_ENDS = {"lf": "\n", "crlf": "\r\n"}


@dataclass(frozen=True)
class Delivery:
    """An input file or folder; ``schema`` is a DDL string and ``options`` go to Spark's reader.

    Set ``line_ends`` to preserve CRLF inside CSV fields: when Spark auto-detects line endings, it
    normalizes an embedded CRLF to LF. If no field contains a line break, set the ``multiLine``
    option to false to make files splittable across tasks.
    """

    path: str
    format: str
    schema: str
    options: Mapping[str, str] = field(default_factory=dict)
    line_ends: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "format", validate_choice("format", self.format, FORMAT_OPTIONS)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records with their ``file_name``; ``raw_text`` is set for corrupt records."""
        file_name = col("_metadata.file_name").alias(FILE_NAME_COLUMN)
        if self.format == "parquet":
            df = (
                spark.read.schema(self.schema)
                .options(**self._options)
                .parquet(self.path)
            )
            return df.select(
                "*", lit(None).cast("string").alias(RAW_TEXT_COLUMN), file_name
            )

        options = {
            **self._options,
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": RAW_TEXT_COLUMN,
        }
        if self.format == "csv":
            reader = spark.read.schema(
                f"{self.schema}, {RAW_TEXT_COLUMN} string"
            ).options(**options)
            return reader.csv(self.path).select("*", file_name)

        # Spark's JSON reader ignores anything after a line's first object, such as a second record
        # after a missing line break. Wrapping the line in an outer object makes that a parse error.
        wrapped_json = concat(lit('{"record":'), "value", lit("}"))
        record_schema = StructType.fromDDL(self.schema)
        wrapper_schema = (
            StructType().add("record", record_schema).add(RAW_TEXT_COLUMN, "string")
        )
        is_corrupt = (
            col("line.record").isNull() | col("line")[RAW_TEXT_COLUMN].isNotNull()
        )
        return (
            spark.read.text(self.path)
            .select(
                "value",
                from_json(wrapped_json, wrapper_schema, options).alias("line"),
                file_name,
            )
            .filter(not_blank("value"))
            .select(
                "line.record.*",
                when(is_corrupt, col("value")).alias(RAW_TEXT_COLUMN),
                FILE_NAME_COLUMN,
            )
        )

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the files as a stream, failing fast on corrupt records to avoid data loss."""
        reader = spark.readStream.format(self.format).options(mode="FAILFAST")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.options(**self._options).load(self.path, schema=self.schema)

    @property
    def _options(self) -> dict[str, str]:
        options = {**FORMAT_OPTIONS[self.format], **self.options}
        if self.line_ends:
            options["lineSep"] = LINE_ENDS[
                validate_choice("line ends", self.line_ends, LINE_ENDS)
            ]
        return options
