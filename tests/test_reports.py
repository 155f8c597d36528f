"""End-to-end tests for the text jobs, from CLI to output files. All input is synthetic."""

import pytest
from pyspark.errors import AnalysisException

from kithstars import cli
from kithstars.sources.paths import OutputOverlapsInput
from tests.comparison import assert_same_rows
from tests.inputs import (
    write_data_folder,
    read_lines_by_file,
    read_output_lines,
    write_parquet_file,
    write_text_file,
)

ADJACENCY = [
    "1\t2,3,4,10",
    "2\t4,3,1",
    "3\t10,2,1",
    "4\t1,2,9",
    "9\t4,10",
    "10\t1,3,9",
    "7\t",
]
DIRTY_ADJACENCY = ["1\t2,2,3", "2\t3,", "3\t1", "5"]
BUSINESSES = [
    "b1::12 Elm StPalo Alto, CA 94301::List(Cafes, Food)",
    "b1::12 Elm StPalo Alto, CA 94301::List(Bakeries)",
    "b2::7 Palo Alto AveEastmere, CA 94041::List()",
    "b3::3 Oak Rdpalo alto, CA 94306::List(Books)",
    'b4::"Pier" 9Westmere, MA 02110::List(Bars)',
    "b5::Plaza: Unit 2Southmere, TX 78701::List(Gyms)",
]
REVIEWS = [
    *["r1::u2::b1::5.0", "r2::u2::b1::5", "r3::u1::b1::2.0", "r4::u1::b2::5.0"],
    *["r5::u3::b3::4.0", "r6::u3::b4::1.0", "r7::u4::b4::2.0", "r8::u4::b9::5.0"],
]


@pytest.fixture
def run(spark, tmp_path, shared_folder):
    """Yield a CLI runner that expands ``{name}`` path placeholders and returns the output lines."""
    typed_reviews = [
        (*line.split("::")[:3], float(line.split("::")[3])) for line in REVIEWS
    ]
    paths = {
        "adjacency": write_text_file(tmp_path / "adjacency.txt", ADJACENCY),
        "dirty": write_text_file(tmp_path / "dirty.txt", DIRTY_ADJACENCY),
        "businesses": write_text_file(tmp_path / "businesses.txt", BUSINESSES),
        "reviews": write_text_file(tmp_path / "reviews.txt", REVIEWS),
        "broken": write_text_file(
            tmp_path / "broken.txt", [*REVIEWS, "r9::u1::b1::five"]
        ),
        "scores": write_text_file(
            tmp_path / "scores.txt", ["b9\t1", "", " b4 \t2.5", "b4\t2"]
        ),
        "table": write_parquet_file(
            tmp_path / "reviews.parquet", "reviews", typed_reviews
        ),
        "out": tmp_path / "out",
        "other": tmp_path / "other",
    }

    def run_command(command):
        cli.run(
            spark,
            cli.build_parser().parse_args(
                [arg.format(**paths) for arg in command.split()]
            ),
        )
        return read_output_lines(paths["out"])

    yield run_command
    assert not list(shared_folder.iterdir())


@pytest.mark.parametrize(
    ("users", "expected"),
    [
        ("2 1", ["1,2\t3,4"]),
        ("1 3", ["1,3\t2,10"]),
        ("3 10", ["10,3\t1"]),
        ("4 9", ["4,9\t"]),
        ("3 4", []),
        ("1 1", []),
        ("1 7", []),
        ("1 99", []),
    ],
)
def test_mutual_friends(run, users, expected):
    assert run("mutual-friends {adjacency} {out} " + users) == expected


def test_duplicate_friend_id_does_not_make_edge_reciprocal(run):
    assert run("mutual-friends {dirty} {out} 1 2") == []


def test_all_pairs_are_written_in_pair_order(run, tmp_path):
    lines = run("mutual-friends-all-pairs {adjacency} {out}")
    assert len(lines) == 9 and {"1,2\t3,4", "1,3\t2,10", "10,9\t"} <= set(lines)
    assert all(
        file_lines == sorted(file_lines)
        for file_lines in read_lines_by_file(tmp_path / "out")
    )


def test_top_pairs_are_written_in_descending_order_with_doubled_counts(run):
    expected = [f"{pair}\t4" for pair in "1,2 1,3 1,9 10,2 10,4 3,4".split()]
    expected += [f"{pair}\t2" for pair in "1,10 1,4 10,3 2,3".split()]
    assert run("top-mutual-pairs {adjacency} {out}") == expected


def test_top_pairs_are_padded_with_zero_count_edges(run):
    assert run("top-mutual-pairs {dirty} {out}") == ["2,3\t2", "1,2\t0", "1,3\t0"]


def test_symmetric_adjacency(run):
    assert sorted(run("symmetric-adjacency {dirty} {out}")) == [
        "1\t2,3",
        "2\t1,3",
        "3\t1,2",
        "5\t",
    ]


def test_top_rated_businesses_are_written_in_id_order(run):
    assert run("top-rated-businesses {reviews} {businesses} {out} --k 3") == [
        "b1\t12 Elm StPalo Alto, CA 94301\tList(Cafes, Food)\t4.0",
        "b2\t7 Palo Alto AveEastmere, CA 94041\tList()\t5.0",
        "b9\t\t\t5.0",
    ]


def test_failed_ranking_stage_preserves_previous_output(run, tmp_path):
    previous_output = run(
        "top-rated-businesses {broken} {businesses} {out} --on-error drop"
    )
    with pytest.raises(Exception, match="bad_number"):
        run("top-rated-businesses {broken} {businesses} {out}")
    assert (
        len(previous_output) == 5
        and read_output_lines(tmp_path / "out") == previous_output
    )


def test_ratings_in_area_keeps_duplicates_and_overwrites_previous_output(run):
    command = "ratings-in-area {businesses} {reviews} {out}"
    assert run(command) == ["u1\t2.0", "u1\t5.0", "u2\t5.0", "u2\t5.0"]
    assert run(command + " --area Westmere") == ["u3\t1.0", "u4\t2.0"]


def test_ratings_in_area_fails_on_missing_or_malformed_input(run):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run("ratings-in-area {other} {reviews} {out}")
    with pytest.raises(Exception, match="bad_number"):
        run("ratings-in-area {businesses} {broken} {out}")
    with pytest.raises(Exception, match="bad_number"):
        run("ratings-in-area {businesses} {broken} {out} --area Nowhere")


def test_enrich_scores(run):
    expected = ['b4\t"Pier" 9Westmere, MA 02110\tList(Bars)\t2.5', "b9\t\t\t1.0"]
    assert run("enrich-scores {scores} {businesses} {out}") == expected


def test_running_stages_separately_matches_full_job(run):
    run("average-rating {table} {other}")
    two_stage_output = run("enrich-scores {other} {businesses} {out}")
    assert two_stage_output == run("top-rated-businesses {reviews} {businesses} {out}")


def test_full_business_ranking_is_written_in_order(run):
    expected = ["b2\t5.0", "b9\t5.0", "b1\t4.0", "b3\t4.0", "b4\t1.5"]
    assert run("business-ranking {table} {out}") == expected


def test_export_respects_max_files(run, tmp_path):
    lines = run("export-ratings {table} {out} --max-files 1")
    assert [line[:2] for line in lines] == "b1 b1 b1 b2 b3 b4 b4 b9".split()
    assert len(read_lines_by_file(tmp_path / "out")) == 1


def test_named_query_is_written_as_parquet(spark, run, tmp_path):
    write_data_folder(tmp_path / "other", friend_lists=[("9", ["10"])])
    cli.run(
        spark,
        cli.build_parser().parse_args(
            ["query", "friend_edges", str(tmp_path / "other"), str(tmp_path / "edges")]
        ),
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "edges")), [("10", "9", False, True, False)]
    )


@pytest.mark.parametrize(
    "command",
    [
        "mutual-friends {adjacency} {adjacency} 1 2",
        "mutual-friends-all-pairs {adjacency} {adjacency}",
        "top-mutual-pairs {adjacency} {adjacency}",
        "symmetric-adjacency {adjacency} {adjacency}",
        "top-rated-businesses {reviews} {businesses} {businesses}",
        "ratings-in-area {businesses} {reviews} {reviews}",
        "enrich-scores {scores} {businesses} {scores}",
        "average-rating {table} {table}",
        "business-ranking {table} {table}",
        "export-ratings {table} {table}",
        "load-adjacency {adjacency} {adjacency}",
    ],
)
def test_jobs_reject_output_path_overlapping_input(run, command):
    with pytest.raises(OutputOverlapsInput):
        run(command)


@pytest.mark.parametrize(
    "command",
    [
        "",
        "mutual-friends in out 1",
        "mutual-friends in out 1 2 3",
        "top-mutual-pairs in",
        "top-mutual-pairs in out --k 0",
        "top-rated-businesses reviews out",
        "ratings-in-area businesses reviews out more",
        "stream-friendships inbox out",
        "query no_such_query data out",
    ],
)
def test_invalid_arguments_exit_with_usage_message(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(command.split())
    assert exc_info.value.code == 2 and "usage:" in capsys.readouterr().err
