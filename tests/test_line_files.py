"""Text files written side by side from a table of lines."""

import os

from ledgerline.sources.files import write_line_files


def test_each_path_is_one_file_with_its_lines_by_position(spark, scratch):
    a, b = os.path.join(scratch, "x", "a"), os.path.join(scratch, "y z", "b")
    rows = [(a, i, f"line {i} é") for i in range(25000, 0, -1)] + [(b, 2, None), (b, 1, "first"), (b, 3, "")]
    write_line_files(spark.createDataFrame(rows, "path string, position long, line string").repartition(5))
    with open(a, encoding="utf-8") as file:
        assert file.read() == "".join(f"line {i} é\n" for i in range(1, 25001))
    with open(b, encoding="utf-8") as file:
        assert file.read() == "first\n\n\n"
