"""Pure-Python reference implementations of the operators, written for simplicity rather than speed."""

import hashlib
import heapq
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, pairwise
from statistics import fmean

from xxhash import xxh64_intdigest


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_word_ngrams(
    data: bytes, n_words: int
) -> list[tuple[tuple[bytes, ...], int, int]]:
    words = list(re.finditer(rb"\S+", data)) if n_words else []
    ngrams = [words[i : i + n_words] for i in range(len(words) - n_words + 1)]
    return [
        (tuple(word[0] for word in ngram), ngram[0].start(), ngram[-1].end())
        for ngram in ngrams
        if ngram
    ]


def find_repeated_spans(
    texts: Sequence[str | None], length: int, n_words: int = 0
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    counts.update(
        ngram for data in encoded for ngram, _, _ in extract_word_ngrams(data, n_words)
    )
    spans = []
    for data in encoded:
        covered = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                covered[i : i + length] = b"x" * length
        ngram_spans = [
            (start, stop)
            for ngram, start, stop in extract_word_ngrams(data, n_words)
            if counts[ngram] > 1
        ]
        gaps = [
            (stop, start)
            for (_, stop), (start, _) in pairwise(ngram_spans)
            if data[stop:start].isspace()
        ]
        for start, stop in ngram_spans + gaps:
            covered[start:stop] = b"x" * (stop - start)
        spans.append([match.span() for match in re.finditer(b"x+", covered)])
    return spans


def remove_spans(text: str | None, spans: Sequence[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, stop in reversed(spans):
        del data[start:stop]
    return bytes(data)


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
    hashes = [
        f"{xxh64_intdigest(' '.join(words[i : i + shingle_words]).encode(), 42):064b}"
        for i in starts
    ]
    return int(
        "0"
        + "".join(
            "1" if 2 * bits.count("1") > len(hashes) else "0" for bits in zip(*hashes)
        ),
        2,
    )


def hamming_components(
    fingerprints: Sequence[int], max_distance: int
) -> dict[int, frozenset[int]]:
    components = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(list(components), 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def local_alignment_score(item: Sequence, passage: Sequence) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal = scores[i][j] + (2 if item_token == passage_token else -1)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] - 1, scores[i + 1][j] - 1
            )
    return max(map(max, scores))


def compute_mix_targets(
    sizes: dict, weights: dict, fraction: float = 1, max_epochs: int = 3
) -> dict:
    budget, capped = Fraction(fraction) * sum(sizes.values()), {}
    while True:
        uncapped = {
            source: Fraction(weights[source])
            for source in sizes
            if source not in capped
        }
        targets = {
            source: (budget - sum(capped.values()))
            * uncapped[source]
            / sum(uncapped.values())
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return {
                source: float(target) for source, target in (targets | capped).items()
            }
        capped |= newly_capped


def compute_mix_allocations(rows: Sequence[tuple], weights: dict) -> list[tuple]:
    """Allocate each source's budget to ``(doc_id, source, size)`` rows in order, one pass per epoch, until exhausted."""
    sizes, allocations = Counter(), Counter()
    for _, source, size in rows:
        sizes[source] += size
    budgets = {
        source: math.floor(target + 0.5)
        for source, target in compute_mix_targets(sizes, weights).items()
    }
    while any(budgets.values()):
        for doc_id, source, size in rows:
            allocations[doc_id] += min(size, budgets[source])
            budgets[source] -= min(size, budgets[source])
    return list(allocations.items())


def compute_site_priors(rows: Sequence[tuple]) -> list[tuple]:
    """Append host and path priors to each ``(host, path, score)``. Assumes positive variance at both levels."""
    all_scores = [score for *_, score in rows]
    hosts = defaultdict(list)
    paths = defaultdict(list)
    for host, path, score in rows:
        hosts[host].append(score)
        paths[host, path].append(score)
    hierarchies = [
        ([score], paths[host, path], hosts[host], all_scores)
        for host, path, score in rows
    ]

    def sum_squares(level: int) -> float:
        return sum(
            (fmean(groups[level]) - fmean(groups[level + 1])) ** 2
            for groups in hierarchies
        )

    def sum_size_ratios(inner_level: int, outer_level: int) -> float:
        return sum(
            len(groups[inner_level]) / len(groups[outer_level])
            for groups in hierarchies
        )

    doc_variance = sum_squares(0) / (len(rows) - len(paths))
    path_variance = (sum_squares(1) - (len(paths) - len(hosts)) * doc_variance) / (
        len(rows) - sum_size_ratios(1, 2)
    )
    sampling_noise = (len(hosts) - 1) * doc_variance + (
        sum_size_ratios(1, 2) - sum_size_ratios(1, 3)
    ) * path_variance
    host_variance = (sum_squares(2) - sampling_noise) / (
        len(rows) - sum_size_ratios(2, 3)
    )

    def smoothed_mean(
        group: list, held_out: list, prior: float, strength: float
    ) -> float:
        return (sum(group) - sum(held_out) + strength * prior) / (
            len(group) - len(held_out) + strength
        )

    global_prior = (sum(all_scores) + 1) / (len(rows) + 2)
    priors = []
    for row, (doc, path, host, _) in zip(rows, hierarchies):
        host_prior = smoothed_mean(
            host,
            path,
            global_prior,
            max(1, (doc_variance + path_variance) / host_variance),
        )
        priors.append(
            (
                *row,
                host_prior,
                smoothed_mean(
                    path, doc, host_prior, max(1, doc_variance / path_variance)
                ),
            )
        )
    return priors


def formatted_chat(events: Sequence[tuple]) -> tuple[str, list[tuple[int, int]]]:
    """Return a conversation's text and loss mask from its chronological ``(turn, kind, role, text)`` events."""
    roles, texts = {}, {}
    for turn, kind, role, text in events:
        roles[turn] = role or roles.get(turn, "")
        prefix = texts.get(turn, "") if kind == "delta" else ""
        texts[turn] = (
            None if kind == "delete" or prefix is None else prefix + (text or "")
        )
    formatted, mask = "", []
    for turn in sorted(turn for turn, text in texts.items() if text is not None):
        body = (
            texts[turn]
            .replace("\\", "\\\\")
            .replace("<turn>", "<\\turn>")
            .replace("</turn>", "<\\/turn>")
        )
        formatted += f"<turn>{roles[turn]}\n"
        mask += [(len(formatted), len(body))] * (roles[turn] == "assistant")
        formatted += f"{body}</turn>\n"
    return formatted, mask


def count_repeated_words(words: Sequence[str]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def bm25_ranking(
    documents: Sequence[tuple], query: str | None, k: int, k1_tenths=20, b_percent=50
) -> list[tuple]:
    """Score every ``(doc_id, text)`` with BM25 and return the top ``k`` as ``(rank, doc_id, score)``."""

    def count_terms(text):
        return Counter(
            re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))
        )

    bags = [(doc_id, bag) for doc_id, text in documents if (bag := count_terms(text))]
    n_docs = len(bags)
    total_length = sum(bag.total() for _, bag in bags)
    doc_freq = Counter(t for _, bag in bags for t in bag)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
        for term in count_terms(query)
    }
    hits = []
    for doc_id, bag in bags:
        length_norm = 100 - b_percent + b_percent * bag.total() * n_docs // total_length
        term_scores = [
            idf.get(term, 0) * (10**9 * tf // (1000 * tf + k1_tenths * length_norm))
            for term, tf in bag.items()
        ]
        hits += [(doc_id, sum(term_scores))] * (sum(term_scores) > 0)
    hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
    return [(rank, *hit) for rank, hit in enumerate(hits[:k], start=1)]


def shingle_set(text: str | None, n_words: int) -> frozenset:
    words = split_words(lower_ascii(text))
    return frozenset(
        tuple(words[i : i + n_words])
        for i in range(max(len(words) - n_words + 1, 1))
        if words
    )


def jaccard_links(sets: Sequence[frozenset], min_percent: int) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= min_percent * len(a | b)
    ]


def jaccard_groups(
    documents: Sequence[tuple], n_words: int, min_percent: int
) -> list[tuple]:
    sets = [shingle_set(text, n_words) for _, text in documents]
    components = [{i} for i in range(len(sets))]
    for left, right in jaccard_links(sets, min_percent):
        if right not in components[left]:
            merged = components[left] | components[right]
            for i in merged:
                components[i] = merged
    group_ids = [
        min({documents[i][0] for i in members} - {None}, default=None)
        for members in components
    ]
    return [
        (doc_id, len(shingles), group_id)
        for (doc_id, _), shingles, group_id in zip(documents, sets, group_ids)
    ]


def find_message_errors(messages: Sequence[tuple[str, str]]) -> list[str | None]:
    errors, seen = [], set()
    for role, text in messages:
        if not split_words(text):
            errors.append("blank")
        elif (role, text) in seen:
            errors.append("duplicate")
        else:
            errors.append(None if split_words(text)[-1][-1] in ".!?" else "truncated")
        seen.add((role, text))
    return errors


def find_min_cost_repair(
    messages: Sequence[tuple[str, str]], rerole=2, delete=3, insert=2, truncated=1
) -> tuple:
    """Return ``(cost, audit, repaired messages)`` for the cheapest valid edit script, using uniform-cost search."""
    errors = find_message_errors(messages)
    heap = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, position, repaired = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if position == len(messages) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, list(repaired)
        # Scripts with the same input position, last role and trailing insert count have the same continuations.
        state = position, role_initials[-1:], len(audit) - len(audit.rstrip("I"))
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or audit.endswith("IIII")
            or state in visited
        ):
            continue
        visited.add(state)
        edits = [
            (insert, "I", 0, [(new_role, "")]) for new_role in ("user", "assistant")
        ]
        if position < len(messages):
            edits.append((delete, "D", 1, []))
            if errors[position] in (None, "truncated"):
                penalty, text = (
                    truncated * bool(errors[position]),
                    messages[position][1],
                )
                edits.append((penalty, "K", 1, [messages[position]]))
                edits += [
                    (rerole + penalty, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, op_code, consumed, emitted in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + op_code,
                    position + consumed,
                    (*repaired, *emitted),
                ),
            )


def summarize_repair(rows: Sequence[tuple]) -> tuple:
    """Return ``(gaps, blank, duplicate, truncated, illegal, cost, audit, digest)`` for ``(turn, role, text)`` rows."""
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )
    messages = [row[1:] for row in sorted_rows]
    turns = {row[0] for row in rows} - {None}
    errors, (cost, audit, repaired) = find_message_errors(
        messages
    ), find_min_cost_repair(messages)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(errors.count, ["blank", "duplicate", "truncated"]),
        sum(
            role[:1] + next_role[:1] not in ("su", "ua", "au")
            for (role, _), (next_role, _) in pairwise(messages)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
