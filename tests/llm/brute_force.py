"""Brute-force reference implementations of the operators that cannot be expressed in SQL."""

import re
from collections import Counter, defaultdict
from itertools import combinations


def near_copies(texts, threshold=0.8):
    """Return each text's near-duplicate cluster, link count and keep flag, using all-pairs Jaccard similarity."""
    tokenized = [(text or "").lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        for words in tokenized
    ]
    cluster_ids, n_links = list(range(len(texts))), [0] * len(texts)
    for left, right in combinations(range(len(texts)), 2):
        n_common = len(shingles[left] & shingles[right])
        if (
            n_common
            and n_common / (len(shingles[left]) + len(shingles[right]) - n_common)
            >= threshold
        ):
            n_links[left] += 1
            n_links[right] += 1
            low, high = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = (
                [
                    low if cluster_id == high else cluster_id
                    for cluster_id in cluster_ids
                ]
                if low < high
                else cluster_ids
            )
    return {
        doc_id: (cluster_ids[doc_id], n_links[doc_id], cluster_ids[doc_id] == doc_id)
        for doc_id in range(len(texts))
    }


def find_repeated_spans(texts, length):
    """Return each text's byte length, removed spans and remaining bytes by counting every sliding window."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    expected = {}
    for doc_id, text in enumerate(texts):
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        expected[doc_id] = (
            len(text),
            spans,
            bytes(byte for byte, masked in zip(text, mask) if not masked),
        )
    return expected


def find_shared_passages(texts, length, n_words=51):
    """Return each text's spans of passages that also occur in another text, using an inverted index of passages."""
    texts, docs_by_passage, spans_by_doc = (
        [(text or "").encode() for text in texts],
        defaultdict(set),
        defaultdict(list),
    )
    for doc_id, text in enumerate(texts):
        word_spans = [word.span() for word in re.finditer(rb"\S+", text)]
        for i, (_, word_end) in enumerate(word_spans):
            passage_length = (
                word_spans[i + n_words - 1][0] + 2 - word_end
                if i + n_words <= len(word_spans)
                else length
            )
            start = word_end - 1
            end = word_end - 1 + min(max(passage_length, (length + 1) // 2), length)
            if end <= len(text):
                docs_by_passage[text[start:end]].add(doc_id)
                spans_by_doc[doc_id].append((start, end))
    expected = {}
    for doc_id, text in enumerate(texts):
        mask = bytearray(len(text))
        for start, end in spans_by_doc[doc_id]:
            if len(docs_by_passage[text[start:end]]) > 1:
                mask[start:end] = b"x" * (end - start)
        expected[doc_id] = [match.span() for match in re.finditer(b"x+", mask)]
    return expected


def infer_url_templates(labelled_urls):
    """Return each URL's template, purity and verdict under the default settings by recursing over individual URLs."""
    segments = [re.sub("[0-9]+", "*", url).split("/")[2:] for url, _ in labelled_urls]
    expected = {}

    def count_labels(url_ids):
        labels = [
            labelled_urls[url_id][1]
            for url_id in url_ids
            if labelled_urls[url_id][1] is not None
        ]
        return len(labels), sum(labels)

    def differ_significantly(left, right):
        (n, a), (m, c) = left, right
        return (n + m) * (a * (m - c) - c * (n - a)) ** 2 > 3.84 * n * m * (a + c) * (
            n + m - a - c
        )

    def build_subtree(url_ids, depth, template):
        leaf_ids = [url_id for url_id in url_ids if len(segments[url_id]) == depth]
        purity = (count_labels(leaf_ids)[1] + 1) / (count_labels(leaf_ids)[0] + 3)
        expected.update(
            dict.fromkeys(
                leaf_ids, (template, purity, "block" if purity >= 0.8 else "allow")
            )
        )
        descendant_ids = [url_id for url_id in url_ids if len(segments[url_id]) > depth]
        sizes = Counter(segments[url_id][depth] for url_id in descendant_ids)
        branches = defaultdict(list)
        for url_id in descendant_ids:
            branches[
                segments[url_id][depth] if sizes[segments[url_id][depth]] >= 5 else "*"
            ].append(url_id)
        counts = {
            name: count_labels(branch_ids) for name, branch_ids in branches.items()
        }
        bands = {
            name: (40 * n_bad + n_labels) // (2 * n_labels)
            for name, (n_labels, n_bad) in counts.items()
            if n_labels >= 5
        }
        pools = {
            band: count_labels(
                url_id
                for name in bands
                if bands[name] == band
                for url_id in branches[name]
            )
            for band in bands.values()
        }
        groups = defaultdict(list)
        for name in sorted(branches):
            similar_pools = [
                (pool, band)
                for band, pool in pools.items()
                if band == bands.get(name)
                or not differ_significantly(counts[name], pool)
            ]
            groups[max(similar_pools) if name in bands else name].append(name)
        for names in groups.values():
            segment = names[0] if len(names) == 1 else f"{{{names[0]}..{names[-1]}}}"
            build_subtree(
                [url_id for name in names for url_id in branches[name]],
                depth + 1,
                f"{template}/{segment}",
            )

    for host in {url_segments[0] for url_segments in segments}:
        build_subtree(
            [
                url_id
                for url_id, url_segments in enumerate(segments)
                if url_segments[0] == host
            ],
            1,
            "",
        )
    return expected


def quantize_vectors(vectors, n_subspaces, n_centroids, n_iterations):
    """Product-quantize integer vectors by exhaustive search. Return each vector's code and error, and the codebooks."""
    width = len(vectors[0]) // n_subspaces
    codes = [b""] * len(vectors)
    errors = [0] * len(vectors)
    codebooks = []

    def find_nearest(subvector, centroids):
        return min(
            (sum((x - y) ** 2 for x, y in zip(subvector, centroid)), index)
            for index, centroid in enumerate(centroids)
        )

    for subspace in range(n_subspaces):
        subvectors = [
            vector[subspace * width : (subspace + 1) * width] for vector in vectors
        ]
        centroids = subvectors[:n_centroids]
        for _ in range(n_iterations):
            clusters = defaultdict(list)
            for subvector in subvectors:
                clusters[find_nearest(subvector, centroids)[1]].append(subvector)
            for index, members in clusters.items():
                centroids[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        codebooks.append(centroids)
        for vec_id, (error, index) in enumerate(
            find_nearest(subvector, centroids) for subvector in subvectors
        ):
            codes[vec_id], errors[vec_id] = (
                codes[vec_id] + bytes([index]),
                errors[vec_id] + error,
            )
    return dict(enumerate(zip(codes, errors))), codebooks


def compute_quality_counts(text, ngram_size=8):
    """Count a text's words, word characters, symbols, duplicate lines and words in repeated n-grams."""
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(ngram_size)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
