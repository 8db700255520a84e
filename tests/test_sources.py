"""Tests for raw file ingestion. All malformed lines are synthetic test data."""

from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tallyloom import jobs
from tallyloom.operators.profiles import profile_columns
from tallyloom.sources import delimited, inputs
from tallyloom.sources.headed import FilesWithHeaders, load_people
from tests.support import assert_rows, rows

CASES = {
    "ratings": (
        delimited.RATINGS,
        {
            "1\t9000000000\t10\t5\textra": (1, 9_000_000_000, 10, 5),
            '"+2"\t\t3.5': (2, None, None, None),
            "n/a\t99999999999999999999\t4000000000\t-07": (None, None, None, -7),
            "\t4\t٣\t1L": (None, 4, None, None),
        },
    ),
    "weather": (
        delimited.WEATHER,
        {
            "S1,20240230,TMIN,-1.5,,,Q,": ("S1", 20240230, "TMIN", -1.5),
            '"S,2",2024-01-01, tmin ,NaN': ("S,2", None, " tmin ", None),
            '#S\\3,1,"",1f': ("#S\\3", 1, None, None),
            ",,," + "9" * 50: (None, None, None, None),
        },
    ),
    "purchases": (
        delimited.PURCHASES,
        {
            "1,2,9999999999.99": (1, 2, Decimal("9999999999.99")),
            "1,3,-0.125": (1, 3, Decimal("-0.13")),
            "1,4,$12.50": (1, 4, None),
            '1,5,"1,250.00"': (1, 5, None),
            "1,6,10000000000": (1, 6, None),
        },
    ),
    "titles": (
        delimited.TITLES,
        {
            "1|Café (1999)|x|y": (1, "Café (1999)"),
            '2|"a|b"|x': (2, "a|b"),
            '3| Say "Hi" |x': (3, ' Say "Hi" '),
            '4|"Back\\"|x': (4, "Back\\"),
            "5||x": (5, None),
            "6a": (None, None),
        },
    ),
    "hero names": (
        delimited.HERO_NAMES,
        {
            '1 "RED FØX" retired': (1, "RED FØX"),
            "2 BLUE JAY": (2, "BLUE"),
            'x "BAD"': (None, "BAD"),
            '3 ""': (3, None),
            '4  "GAP"': (4, None),
            " 5 LEAD": (None, "5"),
        },
    ),
}


def write(path, *lines, encoding="utf-8"):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines), encoding=encoding)
    return str(path)


@pytest.mark.parametrize("kind", CASES)
def test_load_and_parse_delimited_return_same_rows(spark, lines, tmp_path, kind):
    layout, expected = CASES[kind]
    raw_lines = ["", *expected, " \t ", *expected]
    path = write(tmp_path / "delivery.txt", *raw_lines, encoding=layout.encoding)
    assert_rows(
        delimited.load_delimited(spark, path, layout, str(tmp_path / "table")),
        [*expected.values()] * 2,
    )
    assert_rows(
        delimited.parse_delimited(lines(*raw_lines, None), layout),
        [*expected.values()] * 2,
    )


def test_load_delimited_does_not_overwrite_existing_table(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        delimited.load_delimited(
            spark,
            write(tmp_path / "in.csv", "1,2,3"),
            delimited.PURCHASES,
            str(tmp_path),
        )


def test_load_people_uses_per_file_headers(spark, tmp_path):
    write(
        tmp_path / "in/a.csv",
        "person_id,name,age,friends",
        '1,"Doe, ""J""",30,5,extra',
        "x, Al ,3.5",
    )
    write(tmp_path / "in/b.csv", "", '"Friends",AGE,age', "7,40,41", "7,40,41")
    write(tmp_path / "in/c.csv", "name,age", "Bo,20")
    result = load_people(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    expected = [
        (1, 'Doe, "J"', 30, 5),
        (None, " Al ", None, None),
        (None, None, 40, 7),
        (None, None, 40, 7),
    ]
    assert_rows(result.people.drop("file_name"), expected)
    assert [(name[-5:], missing) for name, missing in rows(result.rejected_files)] == [
        ("c.csv", ["friends"])
    ]


def test_schema_inference_uses_all_rows(table):
    files = {
        "a": ["whole,real,text,void", f"{'9' * 30},1,1,", "-2,2.5e3,x", ",3"],
        "b": ["only"],
    }
    lines = [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines)
    ]
    assert_rows(
        FilesWithHeaders(
            table("file_name string, line_no bigint, line string", lines)
        ).inferred_schemas(),
        [
            ("a", 1, "whole", "integer", 1),
            ("a", 2, "real", "double", 0),
            ("a", 3, "text", "string", 1),
            ("a", 4, "void", "string", 3),
            ("b", 1, "only", "string", 0),
        ],
    )


def test_friends_by_age_prefers_dataframe_and_falls_back_to_path(
    spark, table, tmp_path
):
    path = write(tmp_path / "people.csv", "name,Age,friends", "Al,30,1", "Bo,30,2")
    assert rows(jobs.friends_by_age(spark, path=path)) == [(30, 1.5)]
    assert rows(
        jobs.friends_by_age(spark, table("age int, friends int", [(9, 4)]), path)
    ) == [(9, 4.0)]
    with pytest.raises(ValueError, match="either"):
        jobs.friends_by_age(spark)
    with pytest.raises(ValueError, match="lacks the column.* friends"):
        jobs.friends_by_age(spark, table("age int", []))


def test_friends_by_age_uses_per_file_headers(spark, tmp_path):
    write(
        tmp_path / "a.csv", "person_id,name,age,friends", "1,Al,30,200", "2,Bo,30,400"
    )
    write(tmp_path / "b.csv", "person_id,name,friends,age", "3,Cy,600,30")
    result = jobs.friends_by_age(spark, path=str(tmp_path))
    assert rows(result) == [(30, 400.0)] and result.dtypes[0] == ("age", "int")
    write(tmp_path / "c.csv", "person_id,name,age,zip", "4,Di,30,90000")
    with pytest.raises(ValueError, match=r"missing: \S*c.csv lacks friends"):
        jobs.friends_by_age(spark, path=str(tmp_path))


def test_jobs_accept_custom_column_mapping(spark, table):
    ratings = table("`film.ID` int, stars int", [(1, 5), (1, 4)])
    with pytest.raises(ValueError, match="ratings input lacks the column.* movie_id"):
        jobs.popular_movies(spark, ratings, {1: "One"})
    assert rows(
        jobs.popular_movies(spark, ratings, {1: "One"}, columns={"movie_id": "FILM.id"})
    ) == [(1, 2, "One")]


def test_profile_columns_handles_special_values_and_empty_input(table):
    readings = [
        ("S", 1, kind, value)
        for kind, value in [("", 0.0), ("a", -0.0), ("A", float("nan")), (None, None)]
    ]
    column_mapping = {
        "station_id": "id",
        "obs_date": "b",
        "measure_type": "c",
        "temperature": "d",
    }
    profile = profile_columns(
        table("weather", readings * 2).toDF("ID", *"bcd"), "weather", column_mapping
    )
    assert [row[2:] for row in rows(profile)] == [
        ("ID", 8, 0, 1),
        ("b", 8, 0, 1),
        ("c", 8, 2, 3),
        ("d", 8, 2, 2),
    ]
    assert {
        row[3:] for row in rows(profile_columns(table("purchases", []), "purchases"))
    } == {(0, 0, 0)}


def test_unreadable_input_logs_and_raises(spark, tmp_path, caplog):
    with pytest.raises(AnalysisException):
        inputs.load_ratings(spark, str(tmp_path / "absent"))
    assert "Cannot read ratings from" in caplog.text
