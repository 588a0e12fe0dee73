"""BPE, fill-in-the-middle and the Merkle manifest against plain versions, on small rows made up here."""

from __future__ import annotations

import os
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricehouse.llm import merkle, queries
from pricehouse.llm.byte_pairs import BytePairs
from pricehouse.llm.fill_in_middle import fill_in_middle, restore_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fim string, place int, total string"
TEXTS = [
    None, "", "\n", "\n\n\n", "one", "one\n", "a\nb\nc", "Ünï\n日本\n😀😀\r\nend", " \t ", "x" * 50_000, " " * 50_000 + "\n" * 50_000,
    "has <P> in it\nline", "near <\nP>\n<S\n>M>\n", "<|endoftext|> and text<|endoftext|>", "It's 12345 o'clock !!   \n\n  ok", "same\ntext\n", "same\ntext\n",
]


def sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """``documents`` with odd texts, repeated rows, and further columns named like ones used inside."""
    langs = [None, "en", "es", "en"]
    rows = [(i, t, langs[i % 4], None if i % 5 == 0 else "web", len(t or ""), "x", 1, "y") for i, t in enumerate(TEXTS)]
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(rows + rows[-1:], SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("nothing"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def test_no_documents_give_no_rows(spark, nothing):
    for query in (queries.encoded_documents, queries.fill_in_middle_documents, queries.manifest_proofs):
        assert query(spark, nothing).count() == 0


def test_encoding_equals_the_tokenizer(spark, folder):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = queries.encoded_documents(spark, folder).collect()
    assert len(got) == len(TEXTS) + 1
    for row in got:
        ids = plain.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha(",".join(map(str, ids))))
        assert row.decoded_sha256 == sha(plain.decode(ids, skip_special_tokens=False))


def test_random_pieces_merge_as_in_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    with open(path, "rb") as file:
        own = BytePairs(file.read())
    draw = np.random.default_rng(3)
    for letters in ("ab", "aeinst", "abcdefghijklmnopqrstuvwxyz", "=-_.", "é日😀ñ"):
        for size in draw.integers(1, 60, 400):
            text = "".join(draw.choice(list(letters), size))
            assert own.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert own.decode(np.array([-1, 10**6, *own.encode("ok")], np.int32)) == "ok"


def cut_plainly(doc_id: int, text: str, unit: str) -> tuple:
    units = re.findall({"line": r"[^\n]*\n|[^\n]+", "word": r"[^ \t-\r]*[ \t-\r]|[^ \t-\r]+"}[unit], text)
    h = [int(sha(f"7:{doc_id}")[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["line", "word"])
def test_cuts_equal_those_of_a_plain_version(spark, unit):
    draw = np.random.default_rng(4)
    texts = TEXTS + ["".join(draw.choice(list("ab é\n\t日"), n)) for n in draw.integers(0, 90, 300)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, fim string")
    made = fill_in_middle(docs, unit).select("doc_id", "fim.*", restore_text(made_column("output"), made_column("form")).alias("restored"))
    for row in made.collect():
        text = texts[row.doc_id] or ""
        assert tuple(row)[1:6] == cut_plainly(row.doc_id, text, unit)
        assert row.restored == text


def made_column(name: str):
    from pyspark.sql import functions as F

    return F.col(f"fim.{name}")


def test_cut_documents_have_digests_of_both_texts(spark, folder):
    for row in queries.fill_in_middle_documents(spark, folder).collect():
        n, form, prefix, middle, output = cut_plainly(row.doc_id, TEXTS[row.doc_id] or "", "line")
        assert tuple(row)[1:] == (n, form, prefix, middle, sha(output), sha(TEXTS[row.doc_id] or ""))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf its siblings before and after it per level."""
    ways = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            run = i - i % 8
            way.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 8])))
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], ways


@pytest.mark.parametrize("sizes", [[1], [8], [1, 9], [513, 512, 65, 1], [4200, 3]])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    """The first group is null; keys are out of order, and every third claim is false."""
    rows = [(None if g == 0 else f"g{g}", (i * 7919) % n, sha(f"{g} {(i * 7919) % n}")) for g, n in enumerate(sizes) for i in range(n)]
    rows = [(g, k, leaf, sha("false") if k % 3 == 0 else leaf) for g, k, leaf in rows]
    got = merkle.verify(spark.createDataFrame(rows, "group string, key long, leaf string, claimed string")).collect()
    assert len(got) == len(rows)
    groups = {g: tree([leaf for _, leaf in sorted((k, leaf) for h, k, leaf, _ in rows if h == g)]) for g in {r[0] for r in rows}}
    names = sorted(groups, key=lambda g: (g is not None, g))
    root, tops = tree([groups[g][0] for g in names])
    for row in got:
        subroot, ways = groups[row.group]
        way = ways[row.key] + tops[names.index(row.group)]
        node = sha("false") if row.key % 3 == 0 else row.leaf
        for before, after in way:
            node = sha(before + node + after)
        assert (row.subroot, row.root, row.folded) == (subroot, root, node)
        assert row.proof == sha("".join(b + a for b, a in way))
        assert row.verified == (row.key % 3 != 0)


def test_leaves_and_changed_documents(spark, folder):
    got = queries.manifest_proofs(spark, folder).collect()
    assert len(got) == len(TEXTS) + 1
    langs = [None, "en", "es", "en"]

    def part(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    for row in got:
        i, text = row.doc_id, TEXTS[row.doc_id]
        assert row.leaf == sha("".join(map(part, (i, None if i % 5 == 0 else "web", langs[i % 4], len(text or ""), text))))
        changed = crc32(str(i).encode()) % 3 == 0 and text is not None and re.search("[A-Z]", text)
        assert row.verified == (not changed)
