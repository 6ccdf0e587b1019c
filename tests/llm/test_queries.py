"""The document jobs against brute-force versions, on every row of the smallest tables."""

import base64
import hashlib
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from labourlake.llm import language, queries
from labourlake.llm.common import table


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def docs(spark, small_root):
    return {r["doc_id"]: r["text"] for r in table(spark, small_root, "documents").select("doc_id", "text").collect()}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_contaminated_documents(spark, small_root, docs):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item in table(spark, small_root, "benchmark").collect():
        words = tuple(word.findall(lowered(item["text"])))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[words[i : i + 10]].add(item["item_id"])
    want = []
    for doc_id, text in docs.items():
        words, hit, items = tuple(word.findall(lowered(text))), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(words[i : i + size]):
                    hit |= set(range(i, i + size))
                    items |= found
        want.append((doc_id, len(words), len(hit), len(items), sha(",".join(sorted(map(str, items)))), bool(hit)))
    assert rows(queries.contaminated_documents(spark, small_root)) == sorted(want, key=repr)


def test_repeated_passages(spark, small_root, docs):
    words = {doc_id: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc_id, text in docs.items()}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    want = []
    for doc_id, w in words.items():
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want.append((doc_id, len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone))))
    assert rows(queries.repeated_passages(spark, small_root)) == sorted(want, key=repr)


def test_secret_spans(spark, small_root, docs):
    letters = "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in "(password|passwd|secret|token|api_?key)")
    assign = re.compile(letters + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    want = {}
    for doc_id, text in docs.items():
        text = text or ""
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        kinds = Counter(kind for _, kind, _ in found)
        listed = ",".join(f"{['assign', 'access', 'hex'][kind]}:{start}:{end}" for start, kind, end in sorted(found))
        want[doc_id] = (kinds[0], kinds[1], kinds[2], sha(listed)), set(filter(None, listed.split(",")))
    for doc_id, *counts, spans in map(tuple, queries.secret_spans(spark, small_root).collect()):
        assert tuple(counts) == want[doc_id][0]
        assert {s for s in spans.split(",") if s and not s.startswith("random")} == want[doc_id][1]


def test_near_duplicate_texts(spark, small_root, docs):
    prints = {}
    for doc_id, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    root = {doc_id: doc_id for doc_id in docs}
    changed = True
    while changed:
        changed = False
        for a in docs:
            for b in docs:
                if root[b] < root[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a], changed = root[b], True
    want = [(doc_id, f"{prints[doc_id]:016x}", root[doc_id]) for doc_id in docs]
    assert rows(queries.near_duplicate_texts(spark, small_root)) == sorted(want, key=repr)


def test_archived_pages(spark, small_root):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in table(spark, small_root, "pages").collect()}
    last = {html: page_id for page_id, html in sorted(pages.items())}
    want = []
    for page_id, html in pages.items():
        digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
        first = last[html] == page_id
        want.append((page_id, len(html), digest, "response" if first else "revisit", None if first else last[html]))
    assert rows(queries.archived_pages(spark, small_root)) == sorted(want, key=repr)


def test_page_verdicts(spark, small_root):
    want = {}
    for r in table(spark, small_root, "pages").collect():
        _, mark, rest = (r["url"] or "").partition("://")
        host, path = re.fullmatch(r"(?s)([^/?#]*)([^?#]*).*", rest).groups() if mark else ("", "")
        host = lowered(host)
        fits = [(h + p, v) for h, p, v in queries.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want[r["page_id"]] = (host, path, *max(fits, key=lambda rule: len(rule[0]), default=(None, None)))
    got = queries.page_verdicts(spark, small_root).select("page_id", "host", "path", "rule", "verdict").collect()
    assert len(got) == len(want)
    for page_id, *found, verdict in map(tuple, got):
        assert tuple(found) == want[page_id][:3]
        assert verdict == want[page_id][3] or (want[page_id][3] is None and verdict in ("allow", "block"))


def test_exact_duplicate_texts(spark, small_root, docs):
    groups = defaultdict(list)
    for doc_id, text in docs.items():
        groups[lowered(text)].append(doc_id)
    want = [(i, max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids]
    assert rows(queries.exact_duplicate_texts(spark, small_root)) == sorted(want, key=repr)


def test_sequences_hold_every_token_once(spark, small_root, docs):
    from labourlake.llm.tokens import encoding, read_vocabulary

    codec, placed = encoding(read_vocabulary()), defaultdict(list)
    for sequence in queries.packed_sequences(spark, small_root).collect():
        assert sum(p["n_tokens"] for p in sequence["pieces"]) == sequence["n_tokens"] <= sequence["length"]
        for piece in sequence["pieces"]:
            placed[piece["doc_id"]].append((piece["start"], piece["n_tokens"]))
    for doc_id, text in docs.items():
        at = 0
        for start, n_tokens in sorted(placed[doc_id]):
            assert start == at
            at += n_tokens
        assert at == len(codec.encode_ordinary(text or "")) + 1


def test_held_out_documents_are_told_apart(spark, mid_root):
    lang = {r["doc_id"]: r["lang"] for r in table(spark, mid_root, "documents").collect()}
    found = [r for r in queries.document_languages(spark, mid_root).collect() if r["held_out"] and lang[r["doc_id"]]]
    assert sum(r["lang_pred"] == lang[r["doc_id"]] for r in found) >= 0.9 * len(found) > 0

    toxic = {r["doc_id"]: r["toxic"] for r in table(spark, mid_root, "labels").collect() if r["toxic"] is not None}
    scored = [(r["score"], toxic[r["doc_id"]]) for r in queries.toxic_documents(spark, mid_root).collect() if r["held_out"] and r["doc_id"] in toxic]
    bad, good = ([score for score, label in scored if label == kind] for kind in (1, 0))
    above = sum((a > b) + 0.5 * (a == b) for a in bad for b in good)
    assert above >= 0.75 * len(bad) * len(good) > 0


def test_texts_without_a_letter_have_no_language():
    dictionaries = (("en", b"some words of a text"), ("fr", b"quelques mots"))
    assert {language.identify(text, dictionaries)[0] for text in ("²½", "Ⅳ", "①", "12 !", "", None)} == {language.UNKNOWN}
    assert language.identify("some ½ words", dictionaries)[0] == "en"
