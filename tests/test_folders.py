"""Following a real folder of made-up files: what is read, and what becomes of shared names."""

import os

from passage_engine.plans.folders import sync_index_with_folder
from passage_engine.session import work_location


def test_only_new_changed_and_freed_files_are_read(spark, tmp_path):
    def put(name, text, time):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text)
        os.utime(tmp_path / name, (time, time))

    def sync():
        done = sync_index_with_folder(spark, str(tmp_path), path)
        rows = {r.doc_id: r.text for r in done.rows.collect()}
        assert done.rows.count() == len(rows)
        return {d: t[0] for d, t in rows.items()}, (done.added, done.changed, done.deleted, done.unchanged), done.read, done

    path = work_location(spark, "index")
    for name, text in {"x/a.pdf": b"A", "x/b.PDF": b"B", "x/both.pdf": b"C", "y/both.pdf": b"D", "x/c.pdf": b"E", "x/no.txt": b"F"}.items():
        put(name, text * 60, 1000)
    put("x/bad.pdf", b"\xff\xfe", 1000)
    rows, counts, read, done = sync()
    assert (rows, counts, read) == ({"a.pdf": "A", "b.PDF": "B", "c.pdf": "E"}, (6, 0, 0, 0), 4)
    assert [r.paths for r in done.rejected.collect()] == [[f"{tmp_path}/x/both.pdf", f"{tmp_path}/y/both.pdf"]]
    assert [r.path for r in done.errors.collect()] == [f"{tmp_path}/x/bad.pdf"]

    put("x/a.pdf", b"Z" * 60, 2000)
    put("y/c.pdf", b"Y" * 60, 1000)
    os.rename(tmp_path / "y/both.pdf", tmp_path / "y/new.pdf")
    rows, counts, read, _ = sync()
    assert (rows, counts, read) == ({"a.pdf": "Z", "b.PDF": "B", "both.pdf": "C", "new.pdf": "D"}, (2, 1, 1, 4), 3)
    assert sync()[:3] == (rows, (0, 0, 0, 7), 0)
