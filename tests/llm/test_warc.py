"""All pages are synthetic; some embed WARC records, and some files are deliberately corrupt."""

import gzip

import pytest

from tabseries.llm import warc, warc_files
from tests.llm.samples import prose
from tests.support import assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block):
    header = b"WARC/1.0\r\nwarc-type: resource\r\nX-Folded: a\r\n b\r\nContent-Length: %d\r\n\r\n"
    return header % len(block) + block + b"\r\n\r\n"


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_pages_with_embedded_records_round_trip(spark, table, tmp_path, gzip_level):
    embedded_records = "".join(record(b"decoy %d" % i).decode() for i in range(30))
    htmls = [
        embedded_records,
        None,
        "",
        "é😀\r\n\r\n\x00",
        prose(1, 3000),
        "WARC/1.1\r\n",
    ]
    rows = [(i, f"http://example.org/{i} é\r\n", html) for i, html in enumerate(htmls)]
    rows += [rows[3], (None, None, "no id")]
    archive_dir = str(tmp_path / "a b+é%")
    warc.write_archives(table(PAGES_SCHEMA, rows).coalesce(2), archive_dir, gzip_level)
    records = warc.read_archives(spark, archive_dir, range_bytes=1500)
    expected = [
        (
            i,
            f"http://example.org/{i}%20é%0D%0A" if url else "about:blank",
            (html or "").encode(),
        )
        for i, url, html in rows
    ]
    assert_rows(records.select("page_id", "url", "payload"), expected)


@pytest.mark.parametrize("range_bytes", [37, 400, 1 << 20])
def test_reads_only_records_reachable_from_file_start(spark, tmp_path, range_bytes):
    def wrap_in_gzip(content):
        return gzip.compress(content, compresslevel=0)

    # The first embedded record ends at the same offset as its parent, so it links to real records.
    plain_blocks = [record(b"merges")[:-4], b"", record(record(b"deep")) * 3, b"last"]
    gzip_blocks = [wrap_in_gzip(record(b"a member inside")) * 3, b"x" * 900, b"last"]
    (tmp_path / "a.warc").write_bytes(b"".join(map(record, plain_blocks)))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(wrap_in_gzip(record(block)) for block in gzip_blocks)
    )
    (tmp_path / "c.warc.gz").write_bytes(
        gzip.compress(record(b"one member") + record(b"for two"))
    )
    (tmp_path / "d.warc").touch()
    for name, n_candidates in (("a.warc", 11), ("b.warc.gz", 6)):
        assert (
            len(warc_files.scan_range((tmp_path / name).as_uri(), 0, 1 << 20)[0])
            == n_candidates
        )
    records = warc.read_archives(spark, str(tmp_path), range_bytes)
    expected_blocks = [*plain_blocks, *gzip_blocks, b"one member", b"for two"]
    assert_rows(
        records.select("record_type", "payload"),
        [("resource", b) for b in expected_blocks],
    )


def test_truncated_record_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(record(b"whole") + record(b"cut off")[:-6])
    with pytest.raises(ValueError, match=f"at byte {len(record(b'whole'))}"):
        warc.read_archives(spark, str(tmp_path))
    recovered_df = warc.read_archives(spark, str(tmp_path), strict=False)
    assert_rows(recovered_df.select("payload"), [(b"whole",)])


def test_duplicate_payloads_are_stored_once(at_both_sizes, spark, table, tmp_path):
    large_html, small_html = "é" * 50, "x" * 99
    rows = [(i, None, large_html) for i in range(300, 100, -1)] + [
        (1, None, small_html),
        (2, None, small_html),
    ]
    warc.write_archives(table(PAGES_SCHEMA, rows), str(tmp_path), gzip_level=None)
    assert (
        sum(file.read_bytes().count(large_html.encode()) for file in tmp_path.iterdir())
        == 1
    )
    resolved_df = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path)), "payload"
    )
    expected = [(i, 101 if i > 101 else None, html.encode()) for i, _, html in rows]
    assert_rows(resolved_df.select("page_id", "refers_to", "payload"), expected)
    with pytest.raises(FileExistsError):
        warc.write_archives(table(PAGES_SCHEMA, rows), str(tmp_path))


def test_only_committed_write_attempt_is_visible(spark, tmp_path):
    def yield_then_fail():
        yield record(b"first try")
        raise OSError("lost")

    uri = (tmp_path / "part.warc").as_uri()
    with pytest.raises(OSError):
        warc_files.write_temp_archive(uri, yield_then_fail(), None)
    successful_attempt = warc_files.write_temp_archive(
        uri, [record(b"second try")], None
    )
    for _ in range(2):
        warc_files.commit_temp_archive(uri, successful_attempt)
    warc_files.write_temp_archive(
        uri, [record(b"an abandoned attempt that ends late")], None
    )
    assert_rows(
        warc.read_archives(spark, str(tmp_path)).select("payload"), [(b"second try",)]
    )
