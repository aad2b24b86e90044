"""End-to-end CLI tests, from input directories to results."""

import pytest

from cohortloom import TableStore, cli
from cohortloom.model.build import DERIVED_TABLES
from cohortloom.model.summary import summarize_core_tables
from cohortloom.plans.stages import summarize_study
from tests.clinic import RA
from tests.support import (
    assert_consecutive,
    assert_matches_sql,
    assert_rows_equal,
    read_table,
    to_sorted_rows,
    write_files,
)


@pytest.fixture
def command(spark):
    return lambda *args: cli.run(spark, cli.parse([str(arg) for arg in args]))


def test_study_run_by_stage_matches_end_to_end_result(
    spark, command, data_root, tmp_path, capsys
):
    data_dir = data_root / "sf0.001"
    config = tmp_path / "study.toml"
    config.write_text(
        f'source_dir = "{data_dir}"\nvocabulary_dir = "{data_dir}"\nseed = 1\nas_of = 2025-01-01\n'
    )
    study_args = (
        "study",
        "--config",
        config,
        "--output-dir",
        tmp_path,
        "--seed",
        20240101,
    )
    for stage in ("extract", "map", "analyse"):
        assert command(*study_args, "--first-stage", stage, "--last-stage", stage) == 0
    assert "Osteoporosis" in capsys.readouterr().out
    assert_matches_sql(
        summarize_study(TableStore(spark, tmp_path / "results")),
        data_dir,
        "run_study_end_to_end",
    )


def test_pipeline_runs_from_source_files_to_results(
    spark, command, data_root, tmp_path, capsys
):
    data_dir = data_root / "sf0.001"
    model_dir = tmp_path / "model"
    export_dir = write_files(
        tmp_path / "export", read_table(data_dir, "export_lines").to_pylist()
    )
    vocabulary_dir = write_files(
        tmp_path / "release", read_table(data_dir, "vocab_lines").to_pylist()
    )

    assert (
        command("etl", export_dir, vocabulary_dir, model_dir, "--as-of", "2025-01-01")
        == 0
    )
    assert_matches_sql(
        summarize_core_tables(TableStore(spark, model_dir)),
        data_dir,
        "etl_files_to_cdm",
    )

    n_persons = TableStore(spark, model_dir).row_count("person")
    (tmp_path / "export" / "batch_99").mkdir()
    (tmp_path / "export" / "batch_99" / "patients.csv").write_text(
        "Id,CITY\nlatecomer,Newtown\n"
    )
    assert command("append", export_dir, model_dir) == 0
    assert command("derive", vocabulary_dir, model_dir) == 0
    model = TableStore(spark, model_dir)
    assert set(DERIVED_TABLES) <= set(model)
    assert model.row_count("person") == n_persons + 1
    assert_consecutive(row.person_id for row in model["person"].collect())
    person_keys = set(to_sorted_rows(model["person_map"], "patient", "person_id"))
    for table in (
        "cost",
        "drug_era",
        "payer_plan_period",
        "visit_detail",
        "visit_rollup",
    ):
        assert (
            set()
            < set(to_sorted_rows(model[table], "patient", "person_id"))
            <= person_keys
        )

    assert command("verify", model_dir) == 0
    assert "device_exposure" in capsys.readouterr().out.rpartition("n_misnumbered")[2]
    assert command("upgrade", model_dir, vocabulary_dir, tmp_path / "upgraded") == 0
    assert to_sorted_rows(
        TableStore(spark, tmp_path / "upgraded")["measurement"]
    ) == to_sorted_rows(model["measurement"])
    assert command("characterize", tmp_path / "upgraded", tmp_path / "results") == 0
    assert command("analyse", model_dir, tmp_path / "results") == 0
    capsys.readouterr()
    assert (
        command(
            "sql",
            model_dir,
            "SELECT city || '!' FROM location WHERE city = ?",
            "Newtown",
        )
        == 0
    )
    assert "Newtown!" in capsys.readouterr().out


def test_query_saves_result_to_output_dir(spark, command, plain_clinic, tmp_path):
    assert (
        command(
            "query",
            "keep_demographics",
            plain_clinic,
            "--output",
            tmp_path,
            "--format",
            "csv",
        )
        == 0
    )
    assert_rows_equal(
        TableStore(spark, tmp_path / "answers")["keep_demographics"].select("id"),
        [("p1",), ("p2",)],
    )


def test_failed_check_returns_nonzero_exit_code(command, plain_clinic, caplog):
    assert (
        command(
            "check",
            "--source-dir",
            plain_clinic,
            "--vocabulary-dir",
            plain_clinic,
            "--n-patients",
            9,
        )
        == 1
    )
    assert "quota (found 3, need 9)" in caplog.text


@pytest.mark.parametrize(
    ("text", "complaint"),
    [("sede = 1", "Unknown settings: sede"), ("", "Missing settings")],
)
def test_invalid_config_logs_descriptive_error(
    command, tmp_path, caplog, text, complaint
):
    (tmp_path / "study.toml").write_text(text)
    assert command("study", "--config", tmp_path / "study.toml") == 1
    assert complaint in caplog.text


def test_study_filters_received_exports_by_configured_rules(spark, command, tmp_path):
    exports = {"spring": "a,M\nb,S", "autumn": "c,M", "autumn again": "c,M"}
    for name, patients in exports.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "patients.csv").write_text(f"Id,MARITAL\n{patients}\n")
        (tmp_path / name / "conditions.csv").write_text(
            "PATIENT,CODE\n" + "".join(f"{p},{RA}\n" for p in "abc")
        )

    def receive_exports(*names):
        assert (
            command(
                "receive", tmp_path / "staging", *(tmp_path / name for name in names)
            )
            == 0
        )
        return [
            status
            for *_, status in to_sorted_rows(
                TableStore(spark, tmp_path / "staging")["deliveries"]
            )
        ]

    assert receive_exports("spring", "autumn") == [
        "appended",
        "appended",
        "already delivered",
        "appended",
    ]
    assert receive_exports("autumn again") == ["already delivered"] * 2
    rule = '[[attribute_rules]]\nname = "married"\nattribute = "marital"\noperator = "equals"\nvalue = "M"'
    (tmp_path / "study.toml").write_text(
        f'pool_percent = 100\nvocabulary_dir = ""\n{rule}'
    )
    dir_args = ("--source-dir", tmp_path / "staging", "--output-dir", tmp_path)
    assert (
        command(
            "study",
            "--config",
            tmp_path / "study.toml",
            *dir_args,
            "--last-stage",
            "extract",
        )
        == 0
    )
    published_df = spark.read.csv(str(tmp_path / "extract" / "conditions"), header=True)
    assert_rows_equal(published_df.select("patient"), [("a",), ("c",)])
