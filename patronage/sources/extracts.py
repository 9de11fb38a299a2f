"""Read the programme's extracts from one base folder, as Parquet or CSV with a header row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.fields import has_value
from patronage.functions.text import Rule
from patronage.operators.ordering import number_rows
from patronage.sources import provenance
from patronage.sources.file_order import number_within_files
from patronage.sources.folders import exists
from patronage.sources.schemas import EXTRACT_SCHEMAS, to_ddl
from patronage.sources.tables import read_csv
from patronage.sources.versions import resolve_published_path

# Rules are inlined into the query plan, so limit how many are collected to the driver.
MAX_RULES_SETTING = "spark.patronage.maxRules"
MAX_RULES = 2_000


class ExtractReader:
    """Reads `<folder>/<name>.parquet`, falling back to `<folder>/<name>.csv` (file or folder).

    Delimited files with a header may also end in `.tsv` or `.txt`. In delimited files, `NA` is read
    as null in non-string columns, and also in string columns if `text_na` is set. `delimiters` maps
    extract names to their field delimiter, which defaults to a comma.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        text_na: bool = False,
        delimiters: Mapping[str, str] | None = None,
    ):
        self.delimiters = dict(delimiters or {})
        if unknown_extracts := self.delimiters.keys() - EXTRACT_SCHEMAS.keys():
            raise ValueError(
                f"there are delimiters for unknown extracts: {sorted(unknown_extracts)}"
            )
        self.spark = spark
        self.folder = folder
        self.text_na = text_na
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def path(self, name: str) -> str:
        """Return the first candidate path that exists for the extract."""
        for path in self._choices(name):
            if exists(self.spark, path):
                return path
        raise FileNotFoundError(f"found neither {' nor '.join(self._choices(name))}")

    def fingerprint(self) -> str:
        """Return a digest that changes whenever any extract file changes."""
        candidate_paths = (
            path for name in EXTRACT_SCHEMAS for path in self._choices(name)
        )
        return provenance.fingerprint_files(
            self.spark, [p for p in candidate_paths if exists(self.spark, p)]
        )

    def register(self, *names: str) -> None:
        """Register each given extract as a temporary view of the same name."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    def archived_lines(self, extract_name: str) -> DataFrame:
        """Return the raw lines of all delivered files for one extract."""
        return self["extract_lines"].filter(F.col("extract_name") == extract_name)

    def merchant_rules(self) -> list[Rule]:
        """Load the manually maintained rewrite rules in the order they are applied.

        Each regex is evaluated once here, so an invalid one fails the job regardless of the data.
        """
        regex_check = "regexp_replace('', find_regex, '')"
        checked_rules = self["merchant_rules"].selectExpr(
            "struct(*) AS rule", regex_check
        )
        max_rules = int(self.spark.conf.get(MAX_RULES_SETTING, str(MAX_RULES)))
        rows = checked_rules.orderBy("rule.rule_order").take(max_rules + 1)
        if len(rows) > max_rules:
            raise ValueError(
                f"there are more than {max_rules} rules; raise {MAX_RULES_SETTING}"
            )
        return [Rule(**row.rule.asDict()) for row in rows]

    def _choices(self, name: str) -> list[str]:
        return [
            f"{self.folder}/{name}.{extension}"
            for extension in ("parquet", "csv", "tsv", "txt")
        ]

    def _read(self, name: str) -> DataFrame:
        extract_path = self.path(name)
        data_path = resolve_published_path(self.spark, extract_path)
        if not extract_path.endswith(".parquet"):
            return self._read_csv(name, data_path)
        # Spark moves partition columns to the end, so restore the declared column order.
        return (
            self.spark.read.schema(to_ddl(EXTRACT_SCHEMAS[name]))
            .parquet(data_path)
            .select(*EXTRACT_SCHEMAS[name])
        )

    def _read_csv(self, name: str, path: str) -> DataFrame:
        """Read a CSV extract, matching columns by header; `row_order` defaults to line order."""
        schema = EXTRACT_SCHEMAS[name]
        raw_df = read_csv(
            self.spark,
            path,
            with_position="row_order" in schema,
            delimiter=self.delimiters.get(name, ","),
            one_line_columns=[
                column for column, type_name in schema.items() if type_name != "string"
            ],
        )
        if "row_order" in schema and "row_order" not in raw_df.columns:
            numbered_df = number_within_files(raw_df, "line_no")
            raw_df = number_rows(numbered_df, ["file_path", "line_no"], "row_order")
        return raw_df.select(
            *(
                _cast_to_declared_type(*column, self.text_na)
                for column in schema.items()
            )
        )


def _cast_to_declared_type(name: str, type_name: str, text_na: bool) -> Column:
    """Cast a column to its declared type, failing the job on an invalid value."""
    text = F.col(name).cast("string")
    if type_name == "string":
        return (F.nullif(text, F.lit("NA")) if text_na else text).alias(name)
    cast_error = F.raise_error(
        F.concat(F.lit(f"{name} must be of type {type_name}, not: "), text)
    )
    return F.when(
        has_value(text), F.coalesce(text.try_cast(type_name), cast_error)
    ).alias(name)
