"""Analyses over raw files, started from the command line.  All file contents are made up for these tests."""

from __future__ import annotations

from tallykit.__main__ import main
from tallykit.plans.raw_files import ANALYSES


def test_all_analyses_from_the_command_line(spark, tmp_path, capsys):
    texts = {
        "ratings": "1::10::4::0\n2::10::3::0\n\n1::11::2::0\n1::x::5::0\n",
        "books": "Dios, the sea\nthe END\n",
        "catalogue": '"1","Aurora boreal"\n"2","Sky"\nnothing quoted\n',
        "weather": "station,temperature_max_c\na,31.0\na,3.5\nb,\n",
        "Arte": "Ana,4\nEva,8\n",
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    inputs = [f"--{k}={tmp_path / k}" for k in ("ratings", "books", "catalogue", "weather")] + [f"--marks=Arte={tmp_path / 'Arte'}"]
    assert main(["files", *inputs, "--output", str(tmp_path / "out")]) == 0
    written = dict(line.split("\t") for line in capsys.readouterr().out.splitlines() if line.split("\t")[0] in ANALYSES)
    marks_rows = 2 + 2 + 2 + 1 + 1 + 2 + 0 + 2 + 2
    assert {k: int(v) for k, v in written.items()} == {
        "movie_average_ratings": 3, "movies_rated_above_three": 2, "hot_cold_mild_day_counts": 3,
        "marks_report_from_files": marks_rows, "book_ranking_from_text_files": 4, "titles_with_four_vowels": 1,
    }
    titles = spark.read.option("header", True).csv(str(tmp_path / "out" / "titles_with_four_vowels"))
    assert [tuple(r) for r in titles.collect()] == [("Aurora boreal",)]


def test_chosen_analyses_and_missing_inputs(spark, tmp_path, capsys):
    (tmp_path / "r").write_text("1::10::4::0\n")
    command = ["files", "movie_average_ratings", f"--ratings={tmp_path / 'r'}"]
    assert main([*command, "--output", str(tmp_path / "out")]) == 0
    assert sorted(p.name for p in (tmp_path / "out").iterdir()) == ["movie_average_ratings", "report"]
    assert main(["files", "titles_with_four_vowels", f"--ratings={tmp_path / 'r'}", "--output", str(tmp_path / "o")]) == 2
    assert "catalogue" in capsys.readouterr().err
