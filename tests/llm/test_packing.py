import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterloom.llm.packing import SequenceLimits, pack_bins, pack_examples
from meterloom.llm.queries import (
    TOKENIZER_FILE,
    packed_sequences,
    pack_standard_sequences,
)
from tests.compare import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    generate_text,
    read_rows,
    make_texts_df,
)


def tokenizer_file(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def group_contiguous_pieces(pieces, group_col, position_col):
    """Group pieces by ``group_col`` in position order, asserting there are no gaps or overlaps."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        assert piece[position_col] == sum(
            previous.length for previous in groups[piece[group_col]]
        )
        groups[piece[group_col]].append(piece)
    return list(groups.values())


def reconstruct_examples(pieces):
    return Counter(
        (
            parts[0].doc_id,
            *np.frombuffer(b"".join(part.ids for part in parts), "<u4").tolist(),
        )
        for parts in group_contiguous_pieces(pieces, "example", "start")
    )


def test_dot_product_heuristic_packs_complementary_items_together():
    demands = np.array([[6, 1], [4, 1], [1, 6], [4, 9], [5, 3]])
    assert list(pack_bins(demands, np.array([10, 10]))) == [[3, 0], [4, 2, 1]]


def test_packs_all_sample_tokens_with_low_padding_and_no_shuffle(spark, sample_dir):
    packed = packed_sequences(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(packed)
    pieces = packed.collect()
    doc_ids, texts = zip(*read_rows(sample_dir, "documents", "doc_id", "text"))
    token_ids = {
        doc_id: np.array([*encoded, 2], "<u4")
        for doc_id, encoded in zip(doc_ids, encode_texts(texts))
    }
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert len(group_contiguous_pieces(pieces, "doc_id", "start")) == len(token_ids)

    lengths = [
        sum(p.length for p in parts)
        for parts in group_contiguous_pieces(pieces, "sequence_id", "offset")
    ]
    assert max(lengths) <= 4096 and sum(lengths) == sum(map(len, token_ids.values()))
    assert sum(lengths) > 0.99 * 4096 * len(lengths)


def test_edge_case_rows_round_trip_exactly(spark):
    rows = [*EDGE_CASE_TEXTS, (1, "it's a<|endoftext|>b ΟΔΟΣ e \u0301 12.5%")]
    doc_ids, texts = zip(*rows)
    expected = Counter(
        (doc_id, *token_ids, 2)
        for doc_id, token_ids in zip(doc_ids, encode_texts(texts))
    )
    assert (
        reconstruct_examples(
            pack_standard_sequences(make_texts_df(spark, rows)).collect()
        )
        == expected
    )


def test_instruction_packing_respects_token_segment_and_loss_limits(spark):
    # The prompts and answers are synthetic.
    rows = [
        (n, generate_text(n, n % 40) if n % 7 else None, generate_text(-n, n % 23))
        for n in range(200)
    ]
    examples = frame(spark, rows, "doc_id long, question string, text string")
    name = "byte_bpe_50k.json"
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=24)
    packed = pack_examples(
        examples, tokenizer_file(name), 7, limits, prompt_col="question"
    )
    pieces = packed.collect()

    doc_ids, prompts, answers = zip(*rows)
    encoded = list(
        zip(doc_ids, encode_texts(prompts, name), encode_texts(answers, name))
    )
    assert reconstruct_examples(pieces) == Counter(
        (doc_id, *prompt_ids, *answer_ids, 7)
        for doc_id, prompt_ids, answer_ids in encoded
    )
    assert sum(piece.loss_tokens for piece in pieces) == sum(
        len(answer_ids) + 1 for *_, answer_ids in encoded
    )
    sequence_usage = [
        (
            sum(p.length for p in segments),
            len(segments),
            sum(p.loss_tokens for p in segments),
        )
        for segments in group_contiguous_pieces(pieces, "sequence_id", "offset")
    ]
    assert np.max(sequence_usage, axis=0).tolist() == [64, 3, 24]


def test_handles_empty_input_and_rejects_invalid_limits(spark):
    assert pack_standard_sequences(make_texts_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        SequenceLimits(loss_tokens=0)
