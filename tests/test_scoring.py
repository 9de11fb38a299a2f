from datetime import date, datetime

import numpy as np
import pytest
from patronage.models.neighbor_index import NeighborIndex
from patronage.models.neighbors import MEASURES
from patronage.plans import delivered, delivered_sql, popular, scoring
from patronage.plans.popular_sql import POPULAR_PREDICT
from patronage.programme.settings import ProgrammeConfig
from patronage.sources.tables import read_stored_parquet
from tests.awkward import make_edge_case_rows
from tests.support import assert_matches_sql, assert_same_rows, write_extracts


def test_empty_ratings_produce_no_scores(spark, empty_dir):
    assert scoring.brand_mf_scoring(spark, empty_dir).isEmpty()


def test_member_subset_predictions_match_full_model(spark, awkward_dir, tmp_path):
    subset_df = popular.popular_predict(spark, awkward_dir, users=(2, 9))
    statement = f"FROM ({POPULAR_PREDICT}) WHERE user_id BETWEEN 2 AND 9"
    assert_matches_sql(subset_df, statement, awkward_dir)
    subset_df.write.parquet(f"{tmp_path}/chosen")
    scored_df = scoring.popular_member_scoring(
        spark, awkward_dir, members_path=f"{tmp_path}/chosen"
    )
    assert not scored_df.isEmpty()
    assert_same_rows(
        scored_df, subset_df.selectExpr("member_id", "brand_code", "true", "prediction")
    )


def test_saved_neighbor_model_scores_new_delivery(spark, tmp_path, monkeypatch):
    """Member 3 and brand Z are both absent from the training ratings."""
    delivery_date = date(2025, 1, 1)
    members = (1, 2, 3)
    train_visits = [
        (m, n, location)
        for m in (1, 2)
        for n, location in enumerate([1, 1, 2, 2 + m], 1)
    ]
    extracts_dir = write_extracts(
        tmp_path / "extracts",
        point_postings=[
            (*visit, 1282, datetime(2025, 1, 1), "", delivery_date)
            for visit in train_visits
        ],
        partner_locations=[(n, n, brand, "", "") for n, brand in enumerate("ABCDZ", 1)],
        account_balance=[(m, 0) for m in members],
        enrollment=[(m, 0, True, True, True) for m in members],
        member_attributes=[(m, True, True, 0, 0) for m in members],
        quality_activity=[(m, 202501, True, True, True, True) for m in members],
    )
    assert scoring.ubcf_delivery_scoring(spark, extracts_dir, str(tmp_path)).isEmpty()

    monkeypatch.delattr(NeighborIndex, "build")
    new_visits = [
        f"3;{n};{location};1282;a,b;2025-02-01 12:00:00"
        for n, location in enumerate("1125", 1)
    ]
    (tmp_path / "new").mkdir()
    (tmp_path / "new" / "points.txt").write_text(
        "\n".join(["header", *new_visits, new_visits[0], "junk"])
    )
    job_dir = f"{tmp_path}/ubcf_delivery_scoring"
    options = {
        "files_dir": f"{tmp_path}/new",
        "delimiter": ";",
        "model_dir": f"{job_dir}/model",
    }
    scoring.ubcf_delivery_scoring(spark, extracts_dir, str(tmp_path), **options)
    expected = [
        (measure, 3, brand, False, 1, 2.5) for measure in MEASURES for brand in "CD"
    ]
    assert_same_rows(read_stored_parquet(spark, f"{job_dir}/predictions"), expected)
    assert (
        read_stored_parquet(spark, f"{job_dir}/csv_scan/quarantine").first().line_text
        == "junk"
    )


def test_custom_programme_codes_produce_same_ratings(spark, tmp_path):
    rows = make_edge_case_rows() | {"extract_lines": []}

    def remap_codes(
        member, points, source, type_code, timestamp, description, delivery_date
    ):
        source = {0: -5}.get(source, source)
        type_code = {1282: -7}.get(type_code, type_code)
        return (
            member,
            points,
            source,
            type_code,
            timestamp,
            description and description.replace("DINE", "DINF"),
            delivery_date,
        )

    remapped_rows = rows | {
        "point_postings": [remap_codes(*row) for row in rows["point_postings"]]
    }
    programme = ProgrammeConfig(-5, -7, "DINF Points Earned ", require_is_active=True)
    extracts_dir = write_extracts(tmp_path / "theirs", **remapped_rows)
    ratings_df = delivered.delivery_ratings(spark, extracts_dir, programme=programme)
    ratings_df = ratings_df.replace("DINF Points Earned", "DINE Points Earned")
    assert_matches_sql(
        ratings_df, delivered_sql.DELIVERY_RATINGS, write_extracts(tmp_path, **rows)
    )
