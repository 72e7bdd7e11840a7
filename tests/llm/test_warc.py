import base64
import hashlib
import struct
from pathlib import Path

import pytest
import zstandard

from cohortspark.llm import queries
from cohortspark.llm.warc import read_archives, write_archives
from cohortspark.session import temporary_settings
from cohortspark.sources.workspace import create_small_df
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    PAGES_SCHEMA,
    make_edge_case_texts,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table_rows

COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def expected_records(pages, min_revisit_bytes=0):
    first_id_by_payload = {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        metadata = (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        original_id = first_id_by_payload.setdefault(payload, page_id)
        if original_id != page_id and len(payload) >= min_revisit_bytes:
            yield *metadata, "revisit", original_id, None
        else:
            yield *metadata, "response", None, payload


@pytest.mark.parametrize(
    ("min_revisit_bytes", "settings"), [(0, NO_BROADCAST_CONF), (10, {})]
)
def test_edge_case_pages_round_trip(spark, tmp_path, min_revisit_bytes, settings):
    pages = [
        (n, f"https://example.com/{n} é", text) for n, text in make_edge_case_texts()
    ]
    # Synthetic attempts to inject WARC headers and record delimiters.
    pages += [
        (950, "x\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (951, None, ""),
    ]
    pages_df = with_clashing_columns(create_small_df(spark, pages, PAGES_SCHEMA))
    archive_dir = f"{tmp_path}/a [1]"
    with temporary_settings(spark, settings):
        write_archives(pages_df, archive_dir, min_revisit_bytes, archive_bytes=500)
    assert len(list(Path(archive_dir).glob("*.warc.zst"))) > 3
    records_df = read_archives(spark, archive_dir).select(*COLUMNS, "payload")
    assert_same_rows(records_df, expected_records(pages, min_revisit_bytes))


def test_standard_zstd_decoder_reads_full_archive_and_individual_records(
    spark, sample_dir, tmp_path
):
    archive_dir = str(tmp_path / "archives")
    pages = [tuple(page.values()) for page in read_table_rows(sample_dir, "pages")]
    records_df = queries.warc_round_trip(spark, sample_dir, archive_dir=archive_dir)
    assert_same_rows(records_df, [record[:-1] for record in expected_records(pages)])

    (path,) = Path(archive_dir).glob("*.warc.zst")
    archive = path.read_bytes()
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    decoder = zstandard.ZstdDecompressor(dictionary)
    decompressed = decoder.stream_reader(archive, read_across_frames=True).read()
    assert decompressed.count(b"WARC/1.1\r\n") == 1 + len(pages)

    bytes_with_dict = bytes_without_dict = 0
    for row in read_archives(spark, archive_dir).collect():
        record = decoder.decompress(archive[row.offset : row.offset + row.length])
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            row.payload + b"\r\n\r\n"
        )
        bytes_with_dict += row.length
        bytes_without_dict += len(zstandard.compress(record, 6))
    assert bytes_with_dict < 0.8 * bytes_without_dict


@pytest.mark.parametrize(("size", "min_revisit_bytes"), [(20, 0), (100, 10_000)])
def test_dictionary_is_trained_on_distinct_payloads(
    spark, tmp_path, monkeypatch, size, min_revisit_bytes
):
    original_train = zstandard.train_dictionary
    training_records = []

    def train_spy(dictionary_bytes, records, **options):
        training_records.extend(records)
        return original_train(dictionary_bytes, records, **options)

    monkeypatch.setattr(zstandard, "train_dictionary", train_spy)
    pages = [(n, None, f"<p>{prose(30, min(n, 40))}</p>") for n in range(120)]
    pages += [(None, None, "<p>no id</p>")] * 2
    pages_df = create_small_df(spark, pages, PAGES_SCHEMA)
    archive_dir = str(tmp_path / "archives")
    write_archives(pages_df, archive_dir, min_revisit_bytes, sample_records=size)
    sampled_payloads = [
        record[record.index(b"<p>") :]
        for record in training_records
        if b"<p>" in record
    ]
    assert len(sampled_payloads) == len(set(sampled_payloads)) == min(size, 42)


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    write_archives(
        create_small_df(spark, [(1, "u", "page")], PAGES_SCHEMA),
        str(tmp_path / "whole"),
    )
    (path,) = (tmp_path / "whole").glob("*.warc.zst")
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / "short.warc.zst").write_bytes(path.read_bytes()[:-20])
    with pytest.raises(Exception, match="short.warc.zst is damaged"):
        read_archives(spark, str(tmp_path / "cut")).collect()


def test_empty_input_writes_no_records_and_existing_dir_is_not_overwritten(
    spark, tmp_path
):
    pages_df = create_small_df(spark, [], PAGES_SCHEMA)
    archive_dir = str(tmp_path / "archives")
    write_archives(pages_df, archive_dir)
    assert read_archives(spark, archive_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)
