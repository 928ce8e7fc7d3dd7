"""Folder listing against a plain Python filter of the same file table."""

import datetime as dt
import os

from passage_engine.sources.manifest import list_files, scan_directory


def _brute(rows, folder):
    prefix = folder.rstrip("/") + "/"
    picked = [r for r in rows if r[0].startswith(prefix) and r[0][len(prefix):]
              and "/" not in r[0][len(prefix):] and r[0][len(prefix):].lower().endswith(".pdf")]
    return sorted(picked)


def test_scan_matches_brute_force_on_every_folder(spark, data_dir):
    files = spark.read.parquet(os.path.join(data_dir, "sf0.01", "pdf_files.parquet"))
    rows = [tuple(r) for r in files.select("path", "size_bytes", "modified_at").collect()]
    folders = {p.rsplit("/", 1)[0] for p, _, _ in rows} | {"/corpus", "/corpus/"}
    for folder in sorted(folders):
        got = [tuple(r) for r in scan_directory(files, folder).collect()]
        assert got == _brute(rows, folder), folder


def test_scan_odd_names_and_limit(spark):
    t = dt.datetime(2024, 1, 1)
    # Made-up paths: upper-case extension, a sub-folder, a non-PDF, a path listed twice.
    rows = [("/c/x/b.PDF", 1, t), ("/c/x/a.pdf", 2, t), ("/c/x/sub/c.pdf", 3, t), ("/c/x/notes.txt", 4, t),
            ("/c/x/a.pdf", 2, t), ("/c/xy/d.pdf", 5, t), ("/c/x/.pdf", 6, t)]
    files = spark.createDataFrame(rows, "path string, size_bytes bigint, modified_at timestamp")
    got = [r.path for r in scan_directory(files, "/c/x").collect()]
    assert got == ["/c/x/.pdf", "/c/x/a.pdf", "/c/x/a.pdf", "/c/x/b.PDF"]
    assert [r.path for r in scan_directory(files, "/c/x/", limit=2).collect()] == ["/c/x/.pdf", "/c/x/a.pdf"]


def test_pdfs_of_a_real_folder_are_found(spark, tmp_path):
    folder = tmp_path / "made up+ü"
    (folder / "sub").mkdir(parents=True)
    for name in ("b 1%20.PDF", "a+b.pdf", "notes.txt", "sub/c.pdf"):
        (folder / name).write_bytes(b"made up")
    for given in (str(folder), str(folder) + "/"):
        got = scan_directory(list_files(spark, given), given).collect()
        assert [(r.path, r.size_bytes) for r in got] == [(f"{folder}/a+b.pdf", 7), (f"{folder}/b 1%20.PDF", 7)]
