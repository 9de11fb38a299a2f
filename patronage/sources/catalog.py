"""Load extracts that have a header row but no declared schema."""

from collections import defaultdict
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.fields import csv_fields, has_value, try_cast_field
from patronage.functions.numeric import total
from patronage.operators.lookup import Lookup
from patronage.sources.lines import get_headers, number_lines
from patronage.sources.schemas import Columns
from patronage.workspace import pin

# Candidate types for schema inference, most specific first, mapped to their Spark type names.
INFERRED_TYPES = {
    "bigint": "bigint",
    "double": "double",
    "boolean": "boolean",
    "timestamp": "timestamp_ntz",
    "string": "string",
}


class Catalog:
    """A catalog of CSV extracts, built from archived lines or the output of `lines.scan_extracts`.

    A record is valid if it is correctly quoted and has as many fields as its file's header. Column
    names come from the extract's first file, and fields are mapped to columns by position.
    """

    def __init__(self, lines: DataFrame):
        fields = F.when(F.col("line_text") != "", csv_fields(F.col("line_text")))
        parsed = lines.withColumns(
            {"fields": fields, "is_blank": F.col("line_text") == ""}
        )
        parsed = parsed.drop("line_text")
        parsed = pin(parsed) if "line_no" in lines.columns else number_lines(parsed)
        header_candidates = parsed.withColumn(
            "names", F.expr("if(is_blank, array(''), fields)")
        )
        self._files = Lookup(
            get_headers(header_candidates, "names"), "extract_name", "file_name"
        )
        valid_fields = (
            "if(array_size(fields) = array_size(header), fields, NULL) AS fields"
        )
        records = self._files.join(parsed).filter("line_no > header_no")
        self._records = records.selectExpr(
            "extract_name", "file_name", "line_no", valid_fields
        )

    def table(
        self, extract_name: str, schema: Columns, with_place: bool = False
    ) -> DataFrame:
        """Return an extract's valid records cast to `schema`; values that fail to cast become null.

        `with_place` adds each record's `file_name` and `line_no`.
        """
        records = self._records.filter(F.col("extract_name") == extract_name)
        typed_columns = [
            try_cast_field(F.get("fields", index), type_name).alias(name)
            for index, (name, type_name) in enumerate(schema.items())
        ]
        position_columns = ["file_name", "line_no"] if with_place else []
        return records.filter("fields IS NOT NULL").select(
            *typed_columns, *position_columns
        )

    def rejected(self) -> DataFrame:
        """Return the extract name, file name and line number of each rejected record."""
        return self._records.filter("fields IS NULL").drop("fields")

    def summary(self) -> DataFrame:
        """Count the files, loaded rows and rejected records for each extract."""
        file_counts = self._files.table.groupBy("extract_name").agg(
            F.count("*").alias("n_files")
        )
        record_counts = self._records.groupBy("extract_name").agg(
            F.count("fields").alias("n_rows"),
            F.count_if(F.isnull("fields")).alias("n_rejected"),
        )
        return file_counts.join(record_counts, "extract_name", "left").fillna(0)

    @cached_property
    def inferred_columns(self) -> DataFrame:
        """Infer the most specific type that fits all values of each column, without sampling."""
        text = F.col("text")
        value_type = F.coalesce(
            *(
                F.when(try_cast_field(text, sql_type).isNotNull(), name)
                for name, sql_type in INFERRED_TYPES.items()
            )
        )
        observed_types = (
            self._records.select(
                "extract_name", F.posexplode("fields").alias("position", "text")
            )
            .groupBy(
                "extract_name",
                "position",
                F.when(has_value(text), value_type).alias("kind"),
            )
            .count()
            .groupBy("extract_name", "position")
            .agg(
                F.array_join(F.array_sort(F.collect_set("kind")), " ").alias("kinds"),
                total(F.when(F.isnotnull("kind"), F.col("count"))).alias("n_values"),
            )
        )
        column_names = (
            self._files.table.groupBy("extract_name")
            .agg(F.min_by("header", "file_name").alias("header"))
            .select(
                "extract_name", F.posexplode("header").alias("position", "column_name")
            )
        )
        inferred_type = (
            F.when(F.col("kinds").isin(*INFERRED_TYPES), F.col("kinds"))
            .when(F.col("kinds") == "bigint double", "double")
            .otherwise("string")
        )
        return (
            column_names.join(observed_types, ["extract_name", "position"], "left")
            .join(self.summary(), "extract_name")
            .fillna({"n_values": 0})
            .select(
                "extract_name",
                (F.col("position") + 1).alias("column_no"),
                "column_name",
                inferred_type.alias("inferred_type"),
                "n_values",
                (F.col("n_rows") - F.col("n_values")).alias("n_nulls"),
            )
        )

    def schemas(self) -> dict[str, Columns]:
        """Return each extract's inferred schema, suffixing blank or duplicate names with the column number."""
        schemas: dict[str, Columns] = defaultdict(dict)
        for column in sorted(self.inferred_columns.collect()):
            schema = schemas[column.extract_name]
            name = column.column_name
            while not name or name.lower() in map(str.lower, schema):
                name = f"{name}_{column.column_no}"
            schema[name] = INFERRED_TYPES[column.inferred_type]
        return dict(schemas)

    def register(self) -> None:
        """Register each extract as a temporary view of the same name, using its inferred schema."""
        for name, schema in self.schemas().items():
            self.table(name, schema).createOrReplaceTempView(
                f"`{name.replace('`', '``')}`"
            )
