import pytest

from patronage import cli
from patronage.session import DEFAULT_SETTINGS, build_session
from tests.support import assert_matches_sql, session_settings


def test_accepts_programme_settings_as_cli_options(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "brand_ratings",
            awkward_dir,
            "--partner-type",
            "-1",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").isEmpty()


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.all_jobs())


def test_configured_settings_override_defaults(spark):
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    assert spark.conf.get(config_key) == DEFAULT_SETTINGS[config_key]
    with session_settings(spark, {config_key: "1m"}):
        assert build_session().conf.get(config_key) == "1m"


def test_save_option_writes_result_as_parquet(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "regular_members",
            awkward_dir,
            "--band",
            "1",
            "5",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    expected_sql = """
        SELECT member_id, count(*) AS n_postings FROM point_postings
        GROUP BY ALL HAVING n_postings <= 5
    """
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), expected_sql, awkward_dir
    )
