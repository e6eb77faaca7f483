"""Secrets found by form and by novelty. All credentials and keys here are made up for the tests."""

import hashlib
import random
import re

from nightledger.llm.queries import secret_spans
from nightledger.llm.secret_scan import scan_secrets

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


def random_string(length, seed, letters=LETTERS):
    return "".join(random.Random(seed).choices(letters, k=length))


def spans(docs, texts):
    rows = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in scan_secrets(docs).collect()}
    assert rows.keys() == set(range(len(texts)))
    return rows


def test_forms(documents):
    key, digest = "AKIA" + "Z9" * 8, "0123456789abcdef" * 2
    texts = [
        'Password : "hunter22" é', f"x {key} y", f"x {digest}", None, "", "password = abc", "AKIA123 0123456789abcdef",
        "secret: token:abcdef123", "the toKen=" + "a" * 6, f"api_key={digest}",
    ]
    found = spans(documents(texts), texts)
    assert found[0] == [("assign", 'Password : "hunter22')] and found[1] == [("access", key)] and found[2] == [("hex", digest)]
    # A value that is too short uses up its text: the name inside is not looked at again.
    assert all(found[i] == [] for i in (3, 4, 5, 6, 7))
    assert found[8] == [("assign", "toKen=aaaaaa")] and found[9] == [("assign", f"api_key={digest}"), ("hex", digest)]


def test_forms_match_a_plain_search(documents):
    draw = random.Random(3)
    pieces = ["token", "Secret", "api_key", "AKIA", '"', "'", " ", "=", ":", "abcdef", "0123", "ABCD", "é", "\n", "ſecret", "apiKey", "passwd"]
    texts = ["".join(draw.choices(pieces, k=60)) for _ in range(300)]
    plain = (
        ("assign", r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    )
    for row in scan_secrets(documents(texts)).collect():
        want = [(m.start(), i, m.end()) for i, (_, p, least) in enumerate(plain) for m in re.finditer(p, texts[row.doc_id]) if len(m[1]) >= least]
        got = [(s.start, s.kind, s.end) for s in row.spans if s.kind != "novel"]
        assert got == [(start, plain[i][0], end) for start, i, end in sorted(want)]


def test_strings_that_nothing_predicts_are_reported(documents):
    code = "def connect(host):\n    client = open_session(host)\n    return client.send(headers)\n"
    secrets = [random_string(n, n) for n in (20, 32, 44, 64)]
    texts = [f"{code}# Authorization: Bearer {s}\n{code}" for s in secrets] + [
        f"{code}private {secrets[0]}\nprivate {secrets[0]}\n",  # a second copy does not explain the first
        f"{code}# the bearer is read from authentication_provider_factory\n",
        f"{code}# private CONNECTION_TIMEOUT_SECONDS\n" * 3,
        f"{code}signature of internationalization and incomprehensibilities\n",
        f"{code}{secrets[1]}\n",  # no sensitive word before it
        "private " + "o" * 100_000,
    ]
    found = spans(documents(texts), texts)
    for i, secret in enumerate(secrets):
        assert found[i] == [("novel", secret)]
    assert found[4] == [("novel", secrets[0])] * 2
    assert all(found[i] == [] for i in range(5, 10))


def test_frequent_identifiers_are_no_secrets(documents):
    name = "qxv_zkwj_pqyx_vjkq_wzxg"  # unlike any word, but used everywhere
    texts = [f"{name} is called here"] * 5 + [f"the token {name}"]
    assert spans(documents(texts), texts)[5] == []
    assert spans(documents(texts[5:]), texts[5:])[0] == [("novel", name)]
    assert scan_secrets(documents([])).count() == 0


def test_spans_of_a_folder_of_documents(spark, documents, tmp_path):
    secret = random_string(32, 1)
    documents([f"private {secret}", "a token=abcdef " + "f" * 30, None]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in secret_spans(spark, str(tmp_path)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (rows[0].n_assign, rows[0].n_novel, rows[0].base_sha256, rows[0].spans) == (0, 1, digest(""), "novel:8:40")
    assert (rows[1].n_assign, rows[1].n_access, rows[1].n_hex) == (1, 0, 1)
    assert rows[1].spans == "assign:2:14,hex:15:45" and rows[1].base_sha256 == digest(rows[1].spans)
    assert rows[2].spans == ""
