"""Tests for file ingestion and CSV export. All input lines are synthetic, some deliberately malformed."""

import gzip
import random
from pathlib import Path

import pytest

from shelfgraph.jobs import cleaning, loading, streams, structure
from shelfgraph.sources import schemas
from shelfgraph.sources.delimited import Dialect, parse_lines, conform_to_schema
from tests import made_up
from tests.comparing import (
    assert_job_matches_sql,
    assert_same_rows,
    fetch_rows,
    create_df,
    read_csv_files,
    collect_rows,
    get_reference_sql,
)

pytestmark = pytest.mark.together

RATING_HEADER = '"User-ID";"ISBN";"Book-Rating"'
BOOK_HEADER = '"ISBN";"Book-Title";"Book-Author";"Pub-Year";"Publisher"'

VALID_LINES = {
    '"1";"0195153448";"7"': (1, "0195153448", 7),
    "+2;034545104x;-3": (2, "034545104x", -3),
    '"9223372036854775807";" 7 ";""': (2**63 - 1, " 7 ", None),
    ";;": (None, None, None),
}
MALFORMED_LINES = {
    '"1";"007"': (1, "007", None),
    '"1";"007";"5";"more"': (1, "007", 5),
    '"2";"cut; off': (2, "cut; off", None),
    '"2";"': (2, None, None),
    '"2";"not cut;"': (2, "not cut;", None),
    "3;007;5" + ";" * 30_000: (3, "007", 5),
    '"abc";"NULL";"7.5"': (None, "NULL", None),
    '"1";"007";" 5"': (1, "007", None),
    '"1";"007";"2147483648"': (1, "007", None),
    "\t": (None, None, None),
    RATING_HEADER: (None, "ISBN", None),
}


def write_input_files(
    folder: str, *files: list[str], line_end: str = "\n", encoding: str = "utf-8"
) -> str:
    for index, lines in enumerate(files):
        Path(folder, f"{index}.csv").write_bytes(
            line_end.join([*lines, ""]).encode(encoding)
        )
    return folder


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_lines_are_loaded_flagged_and_quarantined(
    spark, new_folder, line_end
):
    files = (
        [RATING_HEADER, *VALID_LINES, "", "   "],
        [RATING_HEADER, *MALFORMED_LINES],
        [RATING_HEADER],
    )
    table_path = f"{new_folder()}/ratings"
    input_dir = write_input_files(new_folder(), *files, line_end=line_end)
    expected = [(*row, False) for row in VALID_LINES.values()]
    expected += [(*row, True) for row in MALFORMED_LINES.values()]
    assert_same_rows(
        loading.load_delivery(spark, input_dir, schemas.RATINGS, table_path), expected
    )
    assert_same_rows(
        spark.read.text(f"{table_path}_malformed"),
        [(line,) for line in MALFORMED_LINES],
    )


def test_load_overwrites_table_unless_malformed_limit_is_exceeded(spark, new_folder):
    table_path = f"{new_folder()}/ratings"

    def load_line(line: str, dialect: Dialect = Dialect(), **options) -> None:
        input_dir = write_input_files(
            new_folder(), [dialect.header(schemas.RATINGS), line]
        )
        loading.load_delivery(
            spark, input_dir, schemas.RATINGS, table_path, dialect, **options
        )

    load_line("1;007;abc")
    load_line("2,'00,8',5", dialect=Dialect(separator=",", quote="'"), max_malformed=0)
    for malformed_line in ("3;009;abc", "3;009", "3;009;5;5"):
        with pytest.raises(ValueError, match="1 malformed"):
            load_line(malformed_line, max_malformed=0)
    assert collect_rows(spark.read.schema(schemas.RATINGS).parquet(table_path)) == [
        (2, "00,8", 5)
    ]
    assert collect_rows(spark.read.text(f"{table_path}_malformed")) == []


def test_columns_are_matched_by_header_regardless_of_order_or_extra_columns(
    spark, new_folder
):
    input_dir = Path(new_folder(), "a b")
    table_path = f"{new_folder()}/ratings"
    input_dir.mkdir()
    write_input_files(
        input_dir,
        ['"ISBN";"User-ID";"Book-Rating"', '"0195153448";"42";"7"'],
        [RATING_HEADER, "1;007;2"],
        [],
    )
    (input_dir / "[3] 5%.csv.gz").write_bytes(
        gzip.compress(
            "\ufeffbook-rating;Note;isbn;USER-ID\n3;x;007;4\n3;x;007".encode()
        )
    )
    loading.load_delivery(spark, str(input_dir), schemas.RATINGS, table_path)
    saved_df = spark.read.parquet(table_path)
    assert saved_df.columns == ["user_id", "isbn", "rating", "malformed"]
    assert_same_rows(
        saved_df,
        [
            (42, "0195153448", 7, False),
            (1, "007", 2, False),
            (4, "007", 3, False),
            (None, "007", 3, True),
        ],
    )
    counts_df = streams.stream_rating_files(
        spark, new_folder(), delivery_dir=str(input_dir), files_per_batch=3
    )
    assert_same_rows(counts_df, [("0195153448", 1, 1, False), ("007", 3, 3, False)])


def test_catalogue_load_allows_missing_optional_columns_and_extra_columns(
    spark, new_folder
):
    input_dir = write_input_files(
        new_folder(),
        [f"{BOOK_HEADER};Cover", "1;T;A;1999;P;url"],
        ["Book-Author;ISBN;Book-Title", "B;2;U"],
    )
    loaded_df = loading.load_delivery(
        spark, input_dir, schemas.BOOKS, f"{new_folder()}/books"
    )
    assert_same_rows(
        loaded_df,
        [("1", "T", "A", 1999, "P", False), ("2", "U", "B", None, None, False)],
    )


@pytest.mark.parametrize(
    "header", ["User-ID;ISBN", "User-ID;ISBN;Book-Rating;book-rating", "1;007;5", ""]
)
def test_rejects_file_with_missing_or_duplicate_required_columns(
    spark, new_folder, header
):
    input_dir = write_input_files(
        new_folder(), [RATING_HEADER, "1;007;5"], [header, "1;007;5"]
    )
    with pytest.raises(
        ValueError, match=r"1\.csv needs one each of the headings .*Book-Rating"
    ):
        loading.load_delivery(
            spark, input_dir, schemas.RATINGS, f"{new_folder()}/ratings"
        )


def test_mixed_files_are_routed_to_tables_by_header(spark, new_folder):
    def to_line_records(*files: list[str]) -> list[tuple]:
        return [
            (file_id, line_number, line)
            for file_id, lines in enumerate(files)
            for line_number, line in enumerate(lines, 1)
        ]

    ambiguous_file = ["Book-Title;Book-Author;ISBN;User-ID;Book-Rating", "T;A;009;5;x"]
    data_dir = made_up.write_tables(
        new_folder(),
        rating_lines=[
            *to_line_records(
                ["Book-Title;ISBN;Book-Author;Pub-Year", "T;007;A;abc", " "],
                ["ISBN", "1"],
            ),
            (2, 2, "1;2;3"),
        ],
        book_lines=to_line_records(
            ambiguous_file, [RATING_HEADER], [f"{RATING_HEADER};isbn"]
        ),
    )
    output_dir = new_folder()
    rejected_rows = [
        (*file_key, "refused", *[None] * 5, True)
        for file_key in (("rating_lines", 1), ("rating_lines", 2), ("book_lines", 2))
    ]
    assert_same_rows(
        assert_job_matches_sql(
            loading.load_delivery_by_heading, spark, data_dir, output_dir=output_dir
        ),
        [
            ("rating_lines", 0, "books", None, "007", None, "T", "A", False),
            ("book_lines", 0, "ratings", 5, "009", None, None, None, True),
            *rejected_rows,
        ],
    )
    assert collect_rows(spark.read.parquet(f"{output_dir}/books.parquet")) == [
        ("007", "T", "A", False)
    ]
    assert collect_rows(spark.read.text(f"{output_dir}/ratings.parquet_malformed")) == [
        (ambiguous_file[1],)
    ]


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1"])
def test_load_preserves_special_characters_and_long_titles(spark, new_folder, encoding):
    long_title = "and on " * 5000
    lines = [
        BOOK_HEADER,
        r'"007";" A;\"B\" \\ &amp; ";"Zoë";"0";""',
        f'"008";"{long_title}";"a\x1fb";1999;P',
    ]
    input_dir = write_input_files(new_folder(), lines, encoding=encoding)
    dialect = Dialect(encoding=encoding)
    assert_same_rows(
        loading.load_delivery(
            spark, input_dir, schemas.BOOKS, f"{new_folder()}/books", dialect
        ),
        [
            ("007", ' A;"B" \\ &amp; ', "Zoë", 0, None, False),
            ("008", long_title, "a\x1fb", 1999, "P", False),
        ],
    )


def test_truncated_lines_retain_partial_field_values(spark):
    rng, expected = random.Random(1), {}
    for _ in range(300):
        line, fields = "", []
        for _ in range(3):
            line += ';"' if fields else '"'
            fields.append("")
            for character in ["", *rng.choices('a ;"\\', k=rng.randrange(4))]:
                line += f"\\{character}" if character in ('"', "\\") else character
                fields[-1] += character
                expected[line] = (*(field or None for field in fields), None, None)[:3]
            line += '"'
    parsed_df = parse_lines(
        create_df(spark, [(line,) for line in expected], "line_text string"),
        schemas.BOOKS,
    )
    malformed_df = parsed_df.filter("malformed").select(
        "line_text", "isbn", "title", "author"
    )
    assert_same_rows(
        malformed_df, [(line, *fields) for line, fields in expected.items()]
    )


def test_conform_to_schema_renames_and_casts_source_columns(spark):
    raw_df = spark.sql("SELECT 'extra' AS Note, '007' AS ISBN, '12' AS `User-ID`")
    conformed_df = conform_to_schema(raw_df, schemas.RATINGS)
    assert conformed_df.dtypes == [
        ("user_id", "bigint"),
        ("isbn", "string"),
        ("rating", "int"),
    ]
    assert collect_rows(conformed_df) == [(12, "007", None)]


def test_csv_export_round_trips_with_spark_and_independent_reader(spark, new_folder):
    titles = [
        " outer ",
        'a,"b";c',
        "back\\",
        '\\"',
        '""',
        "two\nlines",
        "\n",
        "#1",
        "NULL",
        "é" * 50_000,
    ]
    books = [(f"{index:03d}", title, title) for index, title in enumerate(titles)] + [
        (None, None, None)
    ]
    data_dir = made_up.write_tables(new_folder(), books=books)
    output_dir = new_folder()
    for num_files in (3, 2):
        exported_df = loading.export_catalogue_csv(
            spark, data_dir, files=num_files, output_dir=output_dir
        )
    assert_same_rows(exported_df, [(*book, 0) for book in books])
    csv_files = read_csv_files(f"{output_dir}/catalogue")
    assert [lines[0] for lines in csv_files] == [
        ["isbn", "title", "author", "rating_count"]
    ] * 2
    assert sorted(line[1] for lines in csv_files for line in lines[1:]) == sorted(
        [*titles, ""]
    )


def test_quarantined_rows_list_all_failed_checks(spark, new_folder):
    known_isbn = "0306406152"
    ratings = [
        (1, known_isbn, 5),
        (2, known_isbn, 11),
        (2, known_isbn, 3),
        (None, "n/a", None),
    ]
    data_dir = made_up.write_tables(
        new_folder(), ratings=ratings, books=[(known_isbn,)]
    )
    output_dir = new_folder()
    cleaning.validate_ratings(spark, data_dir, output_dir=output_dir)
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/quarantine"),
        [
            (2, known_isbn, 11, ["rating_range", "repeated_pair"]),
            (2, known_isbn, 3, ["repeated_pair"]),
            (
                None,
                "n/a",
                None,
                ["null_user", "null_rating", "isbn_form", "not_in_catalogue"],
            ),
        ],
    )


def test_graph_is_saved_as_vertex_and_edge_tables(spark, odd_data, new_folder):
    output_dir = new_folder()
    structure.rating_graph_tables(spark, odd_data, output_dir=output_dir)
    for table, job in (
        ("vertices", structure.graph_vertices),
        ("edges", structure.graph_edges),
    ):
        assert_same_rows(
            spark.read.parquet(f"{output_dir}/{table}"),
            fetch_rows(odd_data, get_reference_sql(job)),
        )
