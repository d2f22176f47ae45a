import base64
import gzip
import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.support import row_multiset, random_text, table, with_conflicting_columns
from tidemark.llm.queries import archive_report
from tidemark.llm.warc import read_warc, resolve_revisits, write_warc
from tidemark.llm.warc_records import encode_record

INDEX_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_index(pages: list[tuple], min_revisit_bytes: int = 0) -> Counter:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(row for row in payloads if row[0] is not None)
    }
    index = Counter()
    for page_id, payload in payloads:
        is_revisit = (
            len(payload) >= min_revisit_bytes
            and max_id_by_payload.get(payload) != page_id
        )
        type_and_ref = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        index[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
    return index


def resource(page_id: int, block: bytes) -> bytes:
    return encode_record({"WARC-Type": "resource", "WARC-Page-ID": page_id}, block)


@pytest.mark.parametrize("compress, min_revisit_bytes", [(False, 0), (True, 5)])
def test_round_trip_preserves_edge_case_pages(
    spark, tmp_path, every_busy_key_is_hot, compress, min_revisit_bytes
):
    # Embed fake WARC records in a page payload; the reader must not parse them as real records.
    embedded_records = (resource(666, b"not a page") * 40).decode()
    pages = [
        (1, "http://example.com/é", embedded_records),
        (2, None, None),
        (3, "a\r\nContent-Length: 1", ""),
    ]
    pages += [(4, "", "😀\r\n\r\n"), (5, "u", random_text(5, 9_000))]
    pages += [
        (6, "u", "twice"),
        (6, "u", "twice"),
        (None, "u", "twice"),
        (None, "u", "alone"),
    ]
    pages += [(page_id, "u", "one common page") for page_id in range(100, 160)]
    output_dir = str(tmp_path / "an archive")
    files_df = write_warc(
        with_conflicting_columns(table(spark, "pages", pages)),
        output_dir,
        compress,
        min_revisit_bytes,
    )
    assert sum(row.n_records for row in files_df.collect()) == len(pages)

    archive_df = read_warc(spark, output_dir, split_bytes=20_000)
    assert row_multiset(resolve_revisits(archive_df), *INDEX_COLUMNS) == expected_index(
        pages, min_revisit_bytes
    )
    assert row_multiset(
        archive_df.where("page_id = 1"), "url", "payload", "is_intact"
    ) == {(pages[0][1], embedded_records.encode(), True): 1}
    with pytest.raises(FileExistsError):
        write_warc(table(spark, "pages", pages), output_dir)


def test_reads_only_records_reachable_from_file_start(spark, tmp_path):
    # Synthetic false boundaries: embedded records that span whole splits, and one that ends
    # at the same offset as its enclosing record.
    embedded_plain = resource(666, b"x") * 20
    embedded_gzip = gzip.compress(resource(666, b"x")) * 20
    blocks = [
        b"",
        embedded_plain,
        embedded_plain[:-4],
        b"WARC/1.1\r\nContent-Length: 999999\r\n\r\n",
        embedded_gzip,
        *[b"plain"] * 12,
    ]
    records = [resource(page_id, block) for page_id, block in enumerate(blocks)]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(gzip.compress(record, compresslevel=0) for record in records)
    )
    (tmp_path / "empty.warc").touch()
    for split_bytes in (len(records[0]), 1 << 20):
        assert row_multiset(
            read_warc(spark, tmp_path, split_bytes), "page_id", "payload"
        ) == Counter([*enumerate(blocks)] * 2)


@pytest.mark.parametrize(
    "name, pack", [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_reports_corrupt_records(spark, tmp_path, name, pack):
    # Deliberately corrupt input: a digest mismatch followed by a truncated final record.
    bad_digest_record = pack(
        encode_record(
            {"WARC-Type": "resource", "WARC-Payload-Digest": "sha1:" + "A" * 32},
            b"changed",
        )
    )
    (tmp_path / name).write_bytes(
        bad_digest_record + pack(resource(2, b"cut off"))[:-6]
    )
    with pytest.raises(
        ValueError, match=f"no whole record at offset {len(bad_digest_record)}"
    ):
        read_warc(spark, tmp_path)
    assert row_multiset(
        read_warc(spark, tmp_path, strict=False), "payload", "is_intact"
    ) == {(b"changed", False): 1}


def test_empty_table(spark, tmp_path):
    assert write_warc(table(spark, "pages", []), str(tmp_path / "none")).isEmpty()
    assert resolve_revisits(read_warc(spark, tmp_path / "none")).isEmpty()


def test_report_lists_every_page(spark, realistic):
    pages = list(zip(*pq.read_table(f"{realistic}/pages.parquet").to_pydict().values()))
    assert row_multiset(archive_report(spark, realistic)) == expected_index(pages)
