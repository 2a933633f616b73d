"""Token alignment of whole texts, straight from its definition."""

import hashlib
import os
from bisect import bisect_left
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm.token_alignment import byte_of_character


def _ends(tokens):
    total, ends = 0, []
    for token in tokens:
        total += len(token)
        ends.append(total)
    return ends


def _groups(text, a, b, byte):
    """Groups as (ids of a, ids of b), or none where the tokens do not give the text back."""
    if not text:
        return []
    encoding = a.encode(" " + text, add_special_tokens=False)
    a_tokens = [bytes(byte[c] for c in token) for token in encoding.tokens]
    b_ids = b.encode(text)
    b_tokens = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in zip(b_ids, map(b.id_to_piece, b_ids))]
    if not b"".join(a_tokens) == b"".join(b_tokens) == (" " + text).encode():
        return []
    ids_at = defaultdict(lambda: ([], []))
    shared = sorted(set(_ends(a_tokens)) & set(_ends(b_tokens)))
    for side, ids, tokens in ((0, encoding.ids, a_tokens), (1, b_ids, b_tokens)):
        for number, end in zip(ids, _ends(tokens)):
            ids_at[shared[bisect_left(shared, end)]][side].append(number)
    groups = [ids_at[end] for end in shared]
    return groups


def alignments(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, digest) of each text."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = byte_of_character()
    groups = [_groups(text, a, b, byte) for text in texts]
    links = [Counter((x, y) for own_a, own_b in each for x in own_a for y in own_b) for each in groups]
    counts = Counter(pair for each in links for pair in each)
    highest = defaultdict(int)
    for (x, _), count in counts.items():
        highest[x] = max(highest[x], count)
    result = []
    for each, own in zip(groups, links):
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in each)
        result.append((
            sum(len(x) for x, _ in each), sum(len(y) for _, y in each), len(each), sum(own.values()),
            sum(n for pair, n in own.items() if counts[pair] == highest[pair[0]]),
            sum(n * counts[pair] for pair, n in own.items()),
            hashlib.sha256(written.encode()).hexdigest() if each else "",
        ))
    return result
