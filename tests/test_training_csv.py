"""Tests that CSV parsing matches line-by-line parsing in plain Python. Malformed lines are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tellerwatch.frames import create_local_df
from tellerwatch.schemas import STRING, record
from tellerwatch.sources.training_csv import HEADER, parse_csv_lines, read_training_csv
from tests.support import at, rows_of

VALID_LINE = '"clean",2025-03-08 00:00:01,2,s,r,t,failed'
VALID_ROW = ("clean", at(1), 2.0, "s", "r", "t", "failed", 1)
TEXT_FIELD_INDICES = (0, 3, 4, 5, 6)

CHARACTERS = st.sampled_from('",\\ \uffff\x00\r 😀') | st.characters(codec="utf-8")
LINES = st.lists(
    st.lists(
        st.tuples(st.text(CHARACTERS, max_size=6), st.booleans()),
        min_size=2,
        max_size=9,
    )
)


def format_csv_field(field, is_quoted):
    return (
        '"' + field.replace('"', '""') + '"'
        if is_quoted or set(field) & set('",')
        else field
    )


def parse_lines(spark, lines):
    single_partition_df = create_local_df(
        spark, [(line,) for line in lines], record(csv_line=STRING)
    ).coalesce(1)
    return rows_of(parse_csv_lines(single_partition_df))


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_text_fields_round_trip(spark, lines):
    rows = parse_lines(
        spark, [",".join(format_csv_field(*field) for field in line) for line in lines]
    )
    padded = [[field or None for field, _ in line] + [None] * 7 for line in lines]
    assert [[row[i] for i in TEXT_FIELD_INDICES] for row in rows] == [
        [line[i] for i in TEXT_FIELD_INDICES] for line in padded
    ]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(CHARACTERS, min_size=1)))
def test_malformed_line_does_not_affect_next_line(spark, malformed_lines):
    malformed_lines = ['"a\uffffb",c,d', *malformed_lines]
    rows = parse_lines(
        spark,
        [
            line
            for malformed_line in malformed_lines
            for line in (malformed_line, VALID_LINE)
        ],
    )
    assert rows[1::2] == [VALID_ROW] * len(malformed_lines)


def test_malformed_files_are_parsed_line_by_line(spark, tmp_path):
    malformed_lines = [
        '"x\uffff",never,"12,50"',
        "",
        '"unclosed,,NaN',
        '"' + '""' * 20_000 + '"',
        HEADER,
    ]
    (tmp_path / "first.csv").write_text(
        "\r\n".join([HEADER, *malformed_lines, VALID_LINE + "," * 30_000]), "utf-8"
    )
    (tmp_path / "second.csv").write_text(f"{HEADER}\n{VALID_LINE}\n", "utf-8-sig")
    rows = sorted(rows_of(read_training_csv(spark, str(tmp_path))))
    id_only_rows = [
        (txn_id, *[None] * 6, 0) for txn_id in ('"' * 20_000, '"unclosed', "x\uffff")
    ]
    assert rows == sorted([*id_only_rows, VALID_ROW, VALID_ROW])
