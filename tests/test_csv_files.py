"""Test CSV exports. The special-character strings are synthetic."""

from itertools import product

import pytest

from lodgewind.operators.columns import literal_table
from lodgewind.sources.csv_files import read_csv, write_csv
from tests.compare import assert_rows_equal
from tests.plain_csv import read_csv_export

SPECIAL_CHARACTERS = 'a",\\\n\r \t\0#\ufeff\u2028\uffff'


def test_special_characters_round_trip_with_spark_and_python_readers(spark, tmp_path):
    texts = [
        "".join(chars)
        for n in (1, 2, 3, 4)
        for chars in product(SPECIAL_CHARACTERS, repeat=n)
    ]
    rows = [(text, str(number), text) for number, text in enumerate(texts)]
    df = literal_table(spark, rows, "first string, number string, last string")
    write_csv(df, str(tmp_path))
    assert_rows_equal(read_csv(spark, str(tmp_path), df.schema), rows)
    assert_rows_equal([record.values() for record in read_csv_export(tmp_path)], rows)


def test_export_overwrites_only_previous_exports(spark, tmp_path):
    for num_rows in (3, 2):
        write_csv(spark.range(num_rows), str(tmp_path))
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="other than a CSV export"):
            write_csv(spark.range(5), str(path))
    assert (len(read_csv_export(tmp_path)), (tmp_path / "notes.txt").read_text()) == (
        2,
        "keep me",
    )
