"""Test that split reads match whole-file reads. All file content is synthetic."""

import csv
import gzip
import json
import random
import tracemalloc

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyshelf.jobs import JOBS
from tallyshelf.operators.keys import DataError
from tallyshelf.sources.csv_files import read_csv, read_csv_cells
from tests.helpers import settings, values

JSON_FRAGMENTS = [
    *'[]{},: \n"\\-.e0',
    "12",
    "true",
    "null",
    "NaN",
    '"é😞"',
    '"\\u00e9"',
    '{"a":[1]}',
]
CELL_FRAGMENTS = [
    "a",
    "Ковш",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\n\n",
    '"\n',
    '\n"',
    '",',
    "\r\n",
]

json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=8,
)
json_like_texts = st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=9).map(
    lambda fragments: f"[{''.join(fragments)}]"
)


@pytest.fixture
def tiny_blocks(spark, like_a_cluster):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        yield


def generate_edge_case_rows(seed: int, count: int) -> list[list]:
    rng = random.Random(seed)
    cells = (
        "".join(rng.choices(CELL_FRAGMENTS, k=rng.randrange(7)))
        for _ in range(2 * count)
    )
    rows = [[n, next(cells), next(cells)] for n in range(count)]
    rows[count // 2][1] = "A cell that spans several blocks.\n" * 50
    return rows


def write_csv(
    path, rows: list[list], line_ending: str = "\n", encoding: str = "utf-8"
) -> None:
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file, lineterminator=line_ending).writerows(rows)


@pytest.mark.parametrize(
    ("ending", "encoding"), [("\n", "utf-8"), ("\r\n", "windows-1251")]
)
def test_quoted_csv_is_split_across_partitions(
    spark, tmp_path, tiny_blocks, ending, encoding
):
    rows = generate_edge_case_rows(1, 400)
    write_csv(
        tmp_path / "large.csv", [[], ["n", "A", "b"], *rows[3:], []], ending, encoding
    )
    write_csv(tmp_path / "small.csv", [["n", "a", "b"], *rows[:3]], ending, encoding)
    with (tmp_path / "large.csv").open("a", newline="") as file:
        file.write('400,5" disk,no end of line')
    read_args = spark, str(tmp_path), "n int, a string, b string", encoding
    split_df = read_csv(*read_args)
    unsplit_rows = values(read_csv(*read_args, split_bytes=1 << 30))
    assert values(split_df) == unsplit_rows
    assert split_df.select(F.spark_partition_id()).distinct().count() > 4
    if ending == "\n":
        assert unsplit_rows[:-1] == [(n, a or None, b or None) for n, a, b in rows]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("b,a\n1,2\n", "header does not conform"),
        ("\ufeffa,b\n1,x\n", "MALFORMED_RECORD"),
        ('a,b\n1,"2\n', "bad_quoting"),
    ],
)
def test_split_read_raises_on_schema_mismatch_or_bad_quoting(
    spark, tmp_path, content, complaint
):
    (tmp_path / "feed.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), "a int, b int", split_bytes=0).collect()


def test_detects_headers_and_unclosed_quotes_across_blocks(
    spark, tmp_path, tiny_blocks
):
    headers = [["n", "a", "b"], ["tall,\n" * 70, 'a "b"', "c"], ["n", "x\ny", "z"]]
    for n, header in enumerate(headers):
        write_csv(
            tmp_path / f"{n}.csv",
            [header, *generate_edge_case_rows(n, 30)],
            encoding="utf-8-sig",
        )
    headers_df, records_df = read_csv_cells(spark, str(tmp_path))
    assert [cells[:4] for _, cells in values(headers_df)] == [
        [*column_names, None] for column_names in headers
    ]
    assert records_df.count() == 90

    with (tmp_path / "2.csv").open("a") as file:
        file.write('"never closed\n' + 'just "" text\n' * 100)
    with pytest.raises(DataError, match="2.csv: bad_quoting"):
        read_csv_cells(spark, str(tmp_path))
