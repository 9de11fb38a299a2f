"""Intermediate datasets built from the extracts and shared across jobs."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.text import Rule
from patronage.models import matrix
from patronage.operators.lookup import KeySample, Lookup
from patronage.parallel import run_concurrently
from patronage.programme import merchants, ratings, visits
from patronage.programme.members import Members
from patronage.programme.settings import DEFAULT_PROGRAMME, ProgrammeConfig
from patronage.sources.extracts import ExtractReader
from patronage.sources.tables import read_stored_parquet
from patronage.workspace import pin


class PipelineStages:
    """Pipeline stages, each built lazily on first access and then reused.

    If `ratings_dir` is set, brand ratings are read from the `brand_ratings` job's output there.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        top_merchants: int = merchants.TOP_MERCHANTS,
        activity_band: tuple[int, int] = merchants.ACTIVITY_BAND,
        ratings_dir: str | None = None,
        programme: ProgrammeConfig = DEFAULT_PROGRAMME,
        text_na: bool = False,
        delimiters: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.extracts = ExtractReader(spark, data_dir, text_na, delimiters)
        self.programme = programme
        self.top_merchants = top_merchants
        self.activity_band = activity_band
        self.ratings_dir = ratings_dir

    @property
    def postings(self) -> DataFrame:
        """All raw point postings."""
        return self.extracts["point_postings"]

    @cached_property
    def members(self) -> Members:
        """The four member tables."""
        extract_names = (
            "account_balance",
            "enrollment",
            "member_attributes",
            "quality_activity",
        )
        return Members(*(self.extracts[name] for name in extract_names))

    @cached_property
    def cohort(self) -> Lookup:
        """Lookup of members with activity in the latest month."""
        return Lookup(
            self.members.active(self.programme.require_is_active), "member_id"
        )

    @cached_property
    def outlets(self) -> Lookup:
        """Lookup from partner outlet to brand."""
        return visits.build_outlet_brand_lookup(self.extracts["partner_locations"])

    @cached_property
    def rules(self) -> list[Rule]:
        """Merchant rules in the order they are applied."""
        return self.extracts.merchant_rules()

    def cohort_and_outlets(self) -> list[Lookup]:
        """Concurrently build the cohort and outlet lookups that partner visit jobs need."""
        return run_concurrently(self.spark, lambda: self.cohort, lambda: self.outlets)

    @cached_property
    def partner_visits(self) -> DataFrame:
        """The cohort's distinct visits to partner outlets."""
        cohort, outlets = self.cohort_and_outlets()
        all_visits = visits.get_distinct_visits(self.postings, outlets, self.programme)
        return cohort.join(
            all_visits,
            "semi",
            visits.filter_visit_postings(self.postings, self.programme),
        )

    @cached_property
    def brand_counts(self) -> DataFrame:
        """Visit counts per cohort member and brand.

        Aggregates first, so a cohort too large to broadcast is never joined to raw visits.
        """
        cohort, outlets = self.cohort_and_outlets()
        all_visits = visits.get_distinct_visits(self.postings, outlets, self.programme)
        return cohort.join_even(visits.count_visits_by_brand(all_visits), "semi")

    @cached_property
    def brand_ratings(self) -> DataFrame:
        """Brand ratings with matrix IDs, used to train the brand models."""
        if self.ratings_dir:
            return read_stored_parquet(self.spark, self.ratings_dir)
        return pin(
            ratings.with_matrix_ids(
                ratings.compute_brand_ratings(self.brand_counts), "brand_code"
            )
        )

    @cached_property
    def earning(self) -> DataFrame:
        """The cohort's point-earning card purchases and partner postings."""
        return self.cohort.join(self._all_earning, "semi", self._earning_keys)

    @cached_property
    def merchant_transactions(self) -> DataFrame:
        """Earning postings at the top merchants, with merchant labels."""
        posting_columns = (
            "member_id",
            "points",
            "source_id",
            "point_ts",
            "point_type_id",
        )
        labelled = self._labelled(self.earning)
        return labelled.select(
            *posting_columns, "merchant_name", "brand_code", "merchant"
        )

    @cached_property
    def band_visits(self) -> DataFrame:
        """Distinct merchant visits by members in the activity band.

        Filters members first to avoid labelling or storing other members' postings.
        """
        top_merchant_postings = self._top_descriptions.join(
            self._all_earning, "semi", self._earning_keys
        )
        members = self.cohort.join_even(
            merchants.in_band(top_merchant_postings, self.activity_band), "semi"
        )
        band_postings = Lookup(members, "member_id").join(
            self._all_earning, "inner", self._earning_keys
        )
        visit_columns = "merchant", "point_ts", "source_id", "points"
        return (
            self._labelled(band_postings)
            .select("member_id", "n_postings", *visit_columns)
            .distinct()
        )

    @cached_property
    def merchant_ratings(self) -> DataFrame:
        """Merchant ratings with matrix IDs."""
        return pin(
            ratings.with_matrix_ids(
                ratings.compute_merchant_ratings(self.band_visits), "merchant"
            )
        )

    @cached_property
    def rating_matrix(self) -> DataFrame:
        """Rating matrix entries for the wide catalogue, built from the raw triplets."""
        return matrix.from_triplets(self.extracts["rating_triplets"])

    @cached_property
    def cells(self) -> DataFrame:
        """The rating matrix, materialized for jobs that read it more than once."""
        return pin(self.rating_matrix.drop("n_rows"))

    @property
    def _all_earning(self) -> DataFrame:
        return visits.filter_earning_postings(self.postings, self.programme)

    @cached_property
    def _earning_keys(self) -> KeySample:
        return KeySample(
            self._all_earning.select("member_id", "description", "source_id")
        )

    @cached_property
    def _top_descriptions(self) -> Lookup:
        earning_postings, rules, _ = run_concurrently(
            self.spark, lambda: self.earning, lambda: self.rules, lambda: self.outlets
        )
        return merchants.build_top_merchant_lookup(
            earning_postings, rules, self.top_merchants
        )

    def _labelled(self, postings: DataFrame) -> DataFrame:
        lookups = (self._top_descriptions, self.outlets)
        prefix = self.programme.partner_prefix
        return merchants.label_transactions(
            postings, *lookups, prefix, self._earning_keys
        )
