"""All keys, tokens and passwords in these tests are fake."""

import random
import re
from hashlib import sha256
from string import ascii_letters, digits

import numpy as np
from meterloom.llm.secret_network import train_network
from tests.compare import frame
from tests.llm.corpus import generate_text, write_table

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", f"(?ai){ASSIGNMENT_PATTERN}", 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
]
RULES += [("hex", "[0-9a-f]+", 0, 16)]
FINDINGS = "before string, candidate string, after string, label int"

EDGE_CASE_TEXTS = [
    "🙂é API_KEY\" : 'abcdefghijkl' and Token=abcdefghijk",
    "token=secret: abcdefghijklmnop",
    'token = "0123456789abcdef0123".',
    "AKIA" + "A" * 13 + " xAKIA" + "0" * 14 + " AKIAAKIA" + "1" * 16,
    "0123456789abcde 0123456789abcdefg",
    "ſecret=abcdefghijklmnop to\u212aen=abcdefghijklmnop password\t=abcdefghijklmnop",
    "passwd==========x=== apikey:password=0123456789abcdef",
    "f" * 100_000,
]


def key(seed, alphabet=ascii_letters + digits, length=24):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def expected_row(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (
        doc_id,
        *counts,
        sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def make_text_with_long_word(seed):
    return f"{generate_text(seed, 8)} {key(seed, 'aeionrst', 12 + seed % 9)} {generate_text(seed + 1, 8)}"


def test_score_uses_full_candidate_and_is_batch_independent():
    secrets = [(b"", key(n).encode(), b"") for n in range(50)]
    network = train_network(secrets, [(b"", b"t" * (12 + n), b"") for n in range(50)])
    non_secret = (b"", b"t" * 30_000, b"")
    trailing_secret = (b"", b"t" * 30_000 + key(99).encode(), b"")
    snippets = [non_secret, *secrets, trailing_secret]
    batch_logits = network.logits(snippets)
    assert batch_logits[0] < 0 < batch_logits[-1]
    assert batch_logits.tolist() == [
        network.logits([snippet])[0] for snippet in snippets
    ]
