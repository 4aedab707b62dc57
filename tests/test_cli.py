import pytest

from tests.compare import rows_of
from tests.inputs import day, make_document, player, squad, write_inputs
from touchline.cli import main
from touchline.jobs import all_jobs


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _description in listed_jobs] == list(all_jobs())


def test_single_load_then_report_on_warehouse(spark, tmp_path, capsys):
    documents = [
        make_document(load, load, teams=[squad(load, player(7))]) for load in (1, 2)
    ]
    lookups = [{"lookup_id": 1, "player_id": 7}]
    root = write_inputs(
        tmp_path / "in", raw_player_details=documents, player_lookups=lookups
    )
    path_args = ["--input", root, "--warehouse", str(tmp_path / "warehouse")]

    main(["load", *path_args, "--load-ts", day(1).isoformat()])
    assert capsys.readouterr().out == f"applied {day(1).isoformat()}\n"
    main(["run", "player_as_of_lookup", *path_args, "--output", str(tmp_path / "out")])
    assert rows_of(spark.read.parquet(str(tmp_path / "out")), "club_id") == [(1,)]


def test_parameters_are_passed_to_job(spark, awkward_root, capsys):
    main(
        [
            "run",
            "labelled_corrections",
            "--input",
            awkward_root,
            "--set",
            "source_label=a desk",
        ]
    )
    assert "a desk" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["run", "nonsense", "--input", "in"], "no job nonsense"),
        (["run", "club_form", "--input", "in", "--set", "typo=1"], "takes no typo"),
        (["load", "--json", "in", "--warehouse", "out"], "needs --load-ts"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, message):
    with pytest.raises(SystemExit, match=message):
        main(arguments)
