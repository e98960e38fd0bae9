"""Archives: round trip of pages, and recovery from damage made on purpose."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
from collections import defaultdict

from cellar.llm.warc import read_archives, salvage, write_archives

DATE = "2024-01-01T00:00:00Z"


def record(i: int, body: bytes) -> bytes:
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:r:{i}>\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
    return head.encode() + b"Content-Length: %d\r\n\r\n" % len(body) + body + b"\r\n\r\n"


BODIES = [b"one", b"", b"two\r\n\r\nWARC/1.1\r\nnot a record", b"x" * 5000, b"last"]


def covered(data: bytes, parts: list) -> bool:
    ends = [0, *(p.position + p.length for p in parts)]
    return ends[-1] == len(data) and all(p.position == e for p, e in zip(parts, ends))


def test_damage_costs_only_the_damaged_records():
    whole = [record(i, b) for i, b in enumerate(BODIES)]
    assert [r.payload for r in salvage(b"".join(whole))] == BODIES
    # Corrupted on purpose: a payload byte, a length, a cut within a record, and stray bytes.
    flipped = whole[3].replace(b"xxxx", b"xxyx", 1)
    length = whole[2].replace(b"Content-Length: ", b"Content-Length: 9")
    for broken, lost in ((flipped, 3), (length, 2), (whole[3][:2000], 3), (b"", 1), (b"stray" + whole[1], None)):
        at = 1 if lost is None else lost
        data = b"".join([*whole[:at], broken, *whole[at + 1 :]])
        parts = list(salvage(data))
        assert [p.payload for p in parts if not p.problem] == [b for i, b in enumerate(BODIES) if i != lost]
        assert len([p for p in parts if p.problem]) == (1 if broken else 0)
        assert covered(data, parts)


def test_gzip_members():
    members = [gzip.compress(record(i, b)) for i, b in enumerate(BODIES)]
    assert [r.payload for r in salvage(b"".join(members))] == BODIES
    cut = members[3][: len(members[3]) // 2]  # cut on purpose
    data = b"".join([*members[:3], cut, record(9, b"plain"), members[4]])
    parts = list(salvage(data))
    assert [p.payload for p in parts if not p.problem] == [*BODIES[:3], b"plain", BODIES[4]]
    assert covered(data, parts)
    assert list(salvage(b"")) == []


def test_damage_within_one_member_costs_only_the_damaged_records():
    rng = random.Random(1)
    bodies = [rng.randbytes(3000) for _ in range(40)]
    whole = [record(i, b) for i, b in enumerate(bodies)]
    # Corrupted on purpose: a record within a sound member, a cut end, and a flipped byte.
    flipped = b"".join([*whole[:7], whole[7][:-9] + b"stray" + whole[7][-4:], *whole[8:]])
    parts = list(salvage(gzip.compress(flipped)))
    assert [p.payload for p in parts if not p.problem] == bodies[:7] + bodies[8:]
    assert len([p for p in parts if p.problem]) == 1
    member, after = gzip.compress(b"".join(whole)), gzip.compress(record(99, b"after"))
    half = len(member) // 2
    for broken in (member[:half], member[:half] + bytes([member[half] ^ 255]) + member[half + 1 :]):
        found = [p.payload for p in salvage(broken + after) if not p.problem]
        assert found[:18] == bodies[:18] and found[-1] == b"after"
        assert len(found) == len(set(found))


def test_all_names_and_folders_are_read(spark, scratch):
    for name in ("crawl-1.warc.gz", "more/crawl-2.warc.gz"):
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(gzip.compress(record(1, name.encode())))
    assert {bytes(r.payload) for r in read_archives(spark, scratch).collect()} == {b"crawl-1.warc.gz", b"more/crawl-2.warc.gz"}


def test_pages_come_back(spark, scratch):
    texts = ["<p>é</p>", None, "", "a\r\n\r\nWARC/1.1\r\nb", "long " * 30_000, "<p>é</p>", "<p>é</p>"]
    rows = [(i, None if i % 3 else f"http://h/{i} x\r\ny", texts[i % 7], "") for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    for least in (0, 5):
        path = f"{scratch}/{least}"
        write_archives(pages, path, DATE, smallest_revisit=least, records_per_file=9)
        same = defaultdict(list)
        for i, _, html, _ in rows:
            same[(html or "").encode()].append(i)
        want = set()
        for payload, ids in same.items():
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            for i in ids:
                again = len(payload) >= least and i != max(ids)
                to = f"<urn:page:{max(ids)}>" if again else None
                body = b"" if again else payload
                want.add((f"<urn:page:{i}>", "revisit" if again else "response", to, digest, len(payload), body))
        got = read_archives(spark, path).collect()
        assert len(got) == len(rows) and not any(r.problem for r in got)
        fields = ("record_id", "record_type", "refers_to", "payload_digest", "payload_length")
        assert {(*(r[f] for f in fields), bytes(r.payload)) for r in got} == want


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/0", DATE)
    assert read_archives(spark, f"{scratch}/0").count() == 0
