"""WARC round trips and preference formatting."""

import base64
import glob
import gzip
import hashlib
import random

from sentiflow.llm import preferences, warc_archive
from sentiflow.llm.storage import Workspace


def test_archive_gives_every_page_back(spark, scratch):
    pages = [(1, "http://a", "<p>é</p>"), (5, "http://b\r\nX: y", "<p>é</p>"), (3, None, "<p>é</p>"), (2, "u", None), (4, "u", ""), (7, "u", "x" * 10**6)]
    frame = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, digest string")
    archive = warc_archive.write_archive(frame, Workspace(spark, "test"))
    found = {r.page_id: r for r in warc_archive.read_archive(archive).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert bytes(found[page_id].payload) == payload and found[page_id].payload_bytes == len(payload)
        assert found[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 5), 3: ("revisit", 5), 5: ("response", None), 2: ("revisit", 4), 4: ("response", None), 7: ("response", None)}
    assert archive.payloads.count() == 3
    warc_archive.export_warc(archive, f"{scratch}/warc")
    data = b"".join(gzip.open(f).read() for f in glob.glob(f"{scratch}/warc/*.gz"))
    records = 0
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        size = int(head.split(b"Content-Length: ")[1])
        assert head.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
        data, records = rest[size + 4:], records + 1
    assert records == len(pages)


def test_small_payloads_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    read = lambda df, **k: warc_archive.read_archive(warc_archive.write_archive(df, Workspace(spark, "test"), **k))
    assert {r.record_type for r in read(frame, least_bytes=3).collect()} == {"response"}
    assert read(frame.limit(0)).count() == 0


def test_a_url_that_looks_like_a_header_refers_to_nothing(spark):
    pages = spark.createDataFrame([(1, "http://a/?q=WARC-Refers-To: <urn:page:5>", "x")], "page_id long, url string, html string")
    row = warc_archive.read_archive(warc_archive.write_archive(pages, Workspace(spark, "test"))).first()
    assert (row.record_type, row.refers_to) == ("response", None)


def test_repeated_pages_each_have_one_record(spark):
    rows = [(1, "u", "ab"), (1, "u", "ab"), (0, "u", "ab"), (None, "u", "cd"), (None, None, "cd"), (4, "u", None), (4, "u", "")]
    archive = warc_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), Workspace(spark, "test"))
    found = sorted((-1 if r.page_id is None else r.page_id, bytes(r.payload), r.record_type, r.refers_to) for r in warc_archive.read_archive(archive).collect())
    assert found == [(-1, b"cd", "response", None)] * 2 + [
        (0, b"ab", "revisit", 1), *[(1, b"ab", "response", None)] * 2, *[(4, b"", "response", None)] * 2]
    assert archive.payloads.count() == 3


def test_turns_are_collected_in_order_without_repeats(spark):
    # Made-up turns, with repeated rows, equal numbers and nulls.
    rows = [(1, 2, "assistant", "B"), (1, 1, "user", "A"), (1, 1, "user", "A"), (1, 2, None, "C"), (2, None, "user", None), (None, 1, "user", "D")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, turns string")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in preferences.collect_turns(turns).collect()}
    assert found == {1: [("user", "A"), (None, "C"), ("assistant", "B")], 2: [("user", None)]}
    assert preferences.collect_turns(turns.limit(0)).count() == 0


def test_preferences_share_their_common_turns(spark):
    # Made-up conversations.
    turn = "array<struct<role:string,text:string>>"
    user, yes, no = ("user", "Hi?"), ("assistant", "Yes."), ("assistant", "No!!")
    rows = [(1, [user, yes], [user, no, user]), (2, [user], [user]), (3, None, [(None, None)]), (4, [], [])]
    found = {r.pair_id: r for r in preferences.format_preferences(
        spark.createDataFrame(rows, f"pair_id long, chosen {turn}, rejected {turn}")).collect()}
    assert found[1].prompt == "<|user|>\nHi?<|end|>\n" and found[1].common_turns == 1
    assert found[1].chosen == "<|assistant|>\nYes.<|end|>\n"
    assert found[1].rejected == "<|assistant|>\nNo!!<|end|>\n<|user|>\nHi?<|end|>\n"
    assert [found[1].rejected[s.start:s.start + s.length] for s in found[1].rejected_loss] == ["No!!<|end|>\n"]
    assert (found[2].common_turns, found[2].chosen, found[2].rejected_loss) == (1, "", [])
    assert found[3].common_turns == 0 and found[3].rejected == "<||>\n<|end|>\n" and found[4].prompt == ""


def test_random_preferences_equal_plain_python(spark):
    # Made-up turns from few roles and texts, so that many conversations share some.
    rng = random.Random(6)
    turns = lambda: [(rng.choice(["user", "assistant", None]), rng.choice(["é", "{role}", "", None])) for _ in range(rng.randrange(5))]
    rows = []
    for i in range(400):
        shared = turns()
        rows.append((i, shared + turns(), shared + turns()))
    turn = "array<struct<role:string,text:string>>"
    found = preferences.format_preferences(spark.createDataFrame(rows, f"pair_id long, chosen {turn}, rejected {turn}")).collect()
    assert len(found) == len(rows)
    render = lambda held: "".join(f"<|{role or ''}|>\n{text or ''}<|end|>\n" for role, text in held)
    for row in found:
        _, chosen, rejected = rows[row.pair_id]
        common = next((k for k, (a, b) in enumerate(zip(chosen, rejected, strict=False)) if a != b), min(len(chosen), len(rejected)))
        assert row.common_turns == common and row.prompt == render(chosen[:common])
        for held, text, spans in ((chosen, row.chosen, row.chosen_loss), (rejected, row.rejected, row.rejected_loss)):
            assert text == render(held[common:])
            assert [text[s.start:s.start + s.length] for s in spans] == [f"{t or ''}<|end|>\n" for role, t in held[common:] if role == "assistant"]
