from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np

from tabloom.text.corpus import NOISE_RULES, SECTION_RULES
from tests.support import records

CATEGORIES = ("room_level", "bed_config", "view", "bedroom_count", "outdoor", "meal")


def load_word_list(data_dir: str, name: str) -> list[dict]:
    return [
        entry for entry in records(data_dir, "lexicon") if entry["list_name"] == name
    ]


def unit(embedding: list | None) -> np.ndarray | None:
    vector = np.array(embedding or [], float)
    return (
        vector / np.linalg.norm(vector)
        if len(vector) == 64 and np.isfinite(vector).all() and vector.any()
        else None
    )


def rooms_keyword_features(data_dir: str) -> list[tuple]:
    entries = [
        entry for entry in load_word_list(data_dir, "room_phrase") if entry["term"]
    ]
    rows = []
    for room in records(data_dir, "rooms"):
        name = (
            "нет_описания"
            if room["supplier_room_name"] is None
            else room["supplier_room_name"]
        )
        name_lower = name.lower()
        matches = [
            e
            for e in entries
            if e["term"] in name_lower
            and re.search(rf"\b{re.escape(e['term'])}\b", name_lower)
        ]
        canonical_terms = sorted({entry["canonical"] for entry in matches})
        flags = [
            int(any(entry["tag"] == category for entry in matches))
            for category in CATEGORIES
        ]
        length_features = (len(name), len(name.split()), len(set(name_lower.split())))
        rows.append(
            (
                room["row_id"],
                *length_features,
                canonical_terms,
                len(canonical_terms),
                *flags,
                sum(flags),
            )
        )
    return rows


def apply_rewrites(text: str, rules) -> str:
    for pattern, replacement in rules:
        text = re.sub(pattern, replacement, text)
    return text.strip()


def corpus_clean(data_dir: str) -> list[tuple]:
    eligible_rows = [
        row
        for row in records(data_dir, "text_storage")
        if len(row["passage"].split()) >= 10
    ]
    cleaned = {
        row["id"]: apply_rewrites(row["passage"], NOISE_RULES) for row in eligible_rows
    }
    return [
        (doc_id, text, text.lower(), len(text.split()))
        for doc_id, text in cleaned.items()
        if len(text.split()) >= 10
    ]


def search_build_index(data_dir: str) -> list[tuple]:
    passages = corpus_clean(data_dir)
    stop_words = {entry["term"] for entry in load_word_list(data_dir, "stop_word")}
    vectors = {
        row["id"]: unit(row["embedding"]) for row in records(data_dir, "text_storage")
    }
    term_freqs = [
        Counter(term for term in re.findall(r"\w\w+", row[2]) if term not in stop_words)
        for row in passages
    ]
    corpus_freqs = Counter(t for tf in term_freqs for t in tf.elements())
    doc_freqs = Counter(t for tf in term_freqs for t in tf)
    vocabulary = set(
        sorted(corpus_freqs, key=lambda term: (-corpus_freqs[term], term))[:2000]
    )
    rows = []
    for (doc_id, text, *_), tf in zip(passages, term_freqs):
        terms = sorted(vocabulary & set(tf))
        raw_weights = [
            tf[term] * (math.log((1 + len(term_freqs)) / (1 + doc_freqs[term])) + 1)
            for term in terms
        ]
        dense_vector = None if vectors[doc_id] is None else vectors[doc_id].tolist()
        rows.append(
            (
                doc_id,
                text,
                terms,
                [weight / math.hypot(*raw_weights) for weight in raw_weights],
                dense_vector,
            )
        )
    return rows


def embed_passages(data_dir: str) -> list[tuple]:
    texts = [
        ("passage", row["id"], row["passage"])
        for row in records(data_dir, "text_storage")
    ]
    texts += [
        ("query", row["question_id"], row["question"] or "")
        for row in records(data_dir, "questions")
    ]
    return [
        (kind, text_id, hash_embedding(kind, text, 64).astype(np.float32).tolist())
        for kind, text_id, text in texts
    ]


def hash_embedding(kind: str, text: str, dim: int) -> np.ndarray:
    indices = [
        zlib.crc32(word.encode()) % dim
        for word in [kind, *re.findall(r"\w+", text.lower())]
    ]
    counts = np.bincount(indices, minlength=dim)
    return counts / np.linalg.norm(counts)


def hybrid_from_raw_text(data_dir: str) -> list[tuple]:
    docs = {
        doc_id: (text, dict(zip(terms, weights)))
        for doc_id, text, terms, weights, _ in search_build_index(data_dir)
    }
    vectors = {
        doc_id: hash_embedding("passage", text, 1024)
        for doc_id, (text, _) in docs.items()
    }
    doc_freqs = Counter(term for _, weights in docs.values() for term in weights)

    def get_top_ten(scores: dict) -> list:
        return sorted(scores, key=lambda doc_id: (-round(scores[doc_id], 9), doc_id))[
            :10
        ]

    rows = []
    for question_row in records(data_dir, "questions"):
        question = (question_row["question"] or "").lower()
        tf = Counter(
            term for term in re.findall(r"\w\w+", question) if term in doc_freqs
        )
        query_weights = {
            term: count * (math.log((1 + len(docs)) / (1 + doc_freqs[term])) + 1)
            for term, count in tf.items()
        }
        sparse_scores = {
            doc_id: sum(
                doc_weights.get(term, 0) * query_weights[term] for term in query_weights
            )
            for doc_id, (_, doc_weights) in docs.items()
        }
        sparse_scores = {
            doc_id: score / math.hypot(*query_weights.values())
            for doc_id, score in sparse_scores.items()
            if score
        }
        query_vector = hash_embedding("query", question, 1024)
        cosines = {
            doc_id: float(query_vector @ doc_vector)
            for doc_id, doc_vector in vectors.items()
        }
        dense_scores, rrf_scores, query_words = (
            {doc_id: cosines[doc_id] for doc_id in get_top_ten(cosines)},
            Counter(),
            set(question.split()),
        )
        for ranking in (dense_scores, get_top_ten(sparse_scores)):
            rrf_scores.update(
                {doc_id: 1 / (60 + rank) for rank, doc_id in enumerate(ranking, 1)}
            )
        overlap = {
            doc_id: len(query_words & set(docs[doc_id][0].lower().split()))
            / max(len(query_words), 1)
            for doc_id in rrf_scores
        }
        top_ids = sorted(
            rrf_scores,
            key=lambda doc_id: (
                -round(overlap[doc_id], 9),
                -round(rrf_scores[doc_id], 9),
                doc_id,
            ),
        )[:10]
        hits = [
            (
                doc_id,
                docs[doc_id][0],
                dense_scores.get(doc_id),
                rrf_scores[doc_id],
                overlap[doc_id],
            )
            for doc_id in top_ids
        ]
        rows += [
            (question_row["question_id"], rank, *hit)
            for rank, hit in enumerate(hits, 1)
        ]
    return rows


def find_similar_pairs(
    data_dir: str, threshold: float
) -> tuple[dict[int, int], dict[tuple[int, int], float]]:
    """Return each row's canonical id (the lowest with the same text) and the Jaccard similarity of pairs meeting the threshold."""
    min_id_by_text, canonical_ids = {}, {}
    for row in sorted(records(data_dir, "text_storage"), key=lambda row: row["id"]):
        canonical_ids[row["id"]] = min_id_by_text.setdefault(
            " ".join(row["passage"].split()), row["id"]
        )
    shingle_sets = {
        doc_id: {text[i : i + 3] for i in range(len(text) - 2)}
        for text, doc_id in min_id_by_text.items()
        if len(text) > 2
    }
    pairs = {}
    for (id_a, left), (id_b, right) in combinations(shingle_sets.items(), 2):
        if min(len(left), len(right)) >= threshold * max(len(left), len(right)) - 1:
            intersection_size = len(left & right)
            pairs[id_a, id_b] = intersection_size / (
                len(left) + len(right) - intersection_size
            )
    return canonical_ids, {
        pair: similarity
        for pair, similarity in pairs.items()
        if similarity >= threshold
    }


def wants_phone(question: str) -> bool:
    return (
        re.search(r"телефон|звонить|вызвать|номер|\+7|8\(", question.lower())
        is not None
    )


def keyword_search(data_dir: str) -> list[tuple]:
    stop_words = {entry["term"] for entry in load_word_list(data_dir, "stop_word")}
    passages = records(data_dir, "text_storage")
    texts = {
        row["id"]: row["passage"].lower()
        for row in passages
        if len(row["passage"]) >= 50
    }
    vocabularies = {
        doc_id: set(text.split()) - stop_words for doc_id, text in texts.items()
    }
    phone_patterns = (
        r"\+7[\d\s()-]{10,}",
        r"8[\d\s()-]{10,}",
        r"\d{3}[-\s]\d{2}[-\s]\d{2}",
    )
    rows = []
    for question_row in records(data_dir, "questions"):
        question = question_row["question"] or ""
        query_words = list(
            dict.fromkeys(re.findall(r'[^\s:,.!?()*+\-/"]{3,}', question.lower()))
        )
        keywords = [word for word in query_words if len(word) >= 4][:4]
        phrases = [
            " ".join(ordered_pair)
            for pair in list(combinations(keywords, 2))[:3]
            for ordered_pair in (pair, pair[::-1])
        ]
        results = []
        for doc_id, text in texts.items():
            if match_count := len(vocabularies[doc_id].intersection(query_words)):
                positions = [text.index(word) for word in keywords[:2] if word in text]
                bonus = 1000 * sum(phrase in text for phrase in phrases)
                bonus += (
                    max(0, 200 - 2 * abs(positions[0] - positions[1]))
                    if len(positions) == 2
                    else 0
                )
                bonus += 500 * sum(
                    bool(re.search(pattern, text))
                    for pattern in phone_patterns
                    if wants_phone(question)
                )
                results.append(
                    (doc_id, match_count, 100 * match_count / len(text) + bonus)
                )
        results.sort(key=lambda result: (-round(result[2], 9), -result[1], result[0]))
        top_results = results[: 50 if wants_phone(question) else 15]
        rows += [
            (question_row["question_id"], rank, *result)
            for rank, result in enumerate(top_results, 1)
        ]
    return rows


def packed_contexts(data_dir: str) -> list[tuple]:
    """Return the expected rows of the prompt job, excluding the prompt column."""
    passages = {row["id"]: row["passage"] for row in records(data_dir, "text_storage")}
    search_results = keyword_search(data_dir)
    rows = []
    for question_row in records(data_dir, "questions"):
        remaining_chars = (
            20_000 if wants_phone(question_row["question"] or "") else 8_000
        )
        fragments = {}
        for doc_id in (
            result[2]
            for result in search_results
            if result[0] == question_row["question_id"]
        ):
            if len(passages[doc_id]) <= remaining_chars or remaining_chars > 200:
                fragments[doc_id] = (
                    passages[doc_id]
                    if len(passages[doc_id]) <= remaining_chars
                    else passages[doc_id][:remaining_chars] + "..."
                )
            remaining_chars -= len(passages[doc_id])
        status = "ready" if fragments else "no_information"
        texts = fragments.values()
        rows.append(
            (
                question_row["question_id"],
                status,
                list(fragments),
                "\n\n".join(texts),
                sum(map(len, texts)),
            )
        )
    return rows


def kb_ingest_documents(data_dir: str) -> list[tuple]:
    crew_ids = {row["user_id"] for row in records(data_dir, "crew")}
    attachments = {
        m["message_id"]: m["attachment"]
        for m in records(data_dir, "chat_messages")
        if m["user_id"] in crew_ids
    }
    chunks = []
    for message_id, file in sorted(attachments.items()):
        if (
            file
            and file["mime_type"] == "application/pdf"
            and None not in (file["pages"] or [None])
        ):
            raw_sections = re.split(
                r"(?=\b\d+(?:\.\d+)*\.|Глава|-----)",
                " ".join("".join(file["pages"]).split()),
            )
            cleaned_sections = [
                text
                for section in raw_sections
                if len(text := apply_rewrites(section, SECTION_RULES)) >= 10
            ]
            chunks += [
                (message_id, chunk_no, text)
                for chunk_no, text in enumerate(cleaned_sections, 1)
            ]
    max_id = max(row["id"] for row in records(data_dir, "text_storage"))
    return [(doc_id, *chunk) for doc_id, chunk in enumerate(chunks, max_id + 1)]


def kb_replay_chat(data_dir: str) -> list[tuple]:
    def lowercase_ascii(text: str) -> bytes:
        return text.encode().lower()

    crew_ids = {row["user_id"] for row in records(data_dir, "crew")}
    sections = kb_ingest_documents(data_dir)
    messages = {
        row["message_id"]: row
        for row in records(data_dir, "chat_messages")
        if row["user_id"] in crew_ids
    }
    rows = sorted(
        [row["id"], row["passage"], None, None]
        for row in records(data_dir, "text_storage")
    )
    command_phrases = (
        "добавить информацию",
        "запомни",
        "забудь, что",
        "выйти",
        "удалить дубликаты",
    )
    for message_id, message in sorted(messages.items()):
        text = "" if message["attachment"] else message["message_text"] or ""
        command = next(
            (phrase for phrase in command_phrases if phrase in text.lower()), None
        )
        ingested_passages = [
            passage for _, source_id, _, passage in sections if source_id == message_id
        ]
        for passage in (
            [" ".join(text.replace(":", "").split()[1:])]
            if command == "запомни"
            else ingested_passages
        ):
            rows.append([rows[-1][0] + 1, passage, message_id, None])
        delete_phrase = lowercase_ascii(" ".join(text.split()[2:]))
        seen = set()
        for row in (row for row in rows if command and row[3] is None):
            matches_delete = (
                command == "забудь, что"
                and delete_phrase
                and delete_phrase in lowercase_ascii(row[1])
            )
            row[3] = (
                message_id
                if matches_delete or command == "удалить дубликаты" and row[1] in seen
                else None
            )
            seen.add(row[1])
    return rows


def search_postings_sync(data_dir: str) -> list[tuple]:
    index_rows = search_build_index(data_dir)
    doc_freqs, rows = (
        Counter(term for _, _, terms, _, _ in index_rows for term in terms),
        [],
    )
    for doc_id, passage, _, deleted_by in kb_replay_chat(data_dir):
        cleaned = apply_rewrites(passage, NOISE_RULES)
        if deleted_by is None and min(len(passage.split()), len(cleaned.split())) >= 10:
            tf = Counter(
                term
                for term in re.findall(r"\w\w+", cleaned.lower())
                if term in doc_freqs
            )
            raw_weights = {
                term: count
                * (math.log((1 + len(index_rows)) / (1 + doc_freqs[term])) + 1)
                for term, count in tf.items()
            }
            rows += [
                (term, doc_id, weight / math.hypot(*raw_weights.values()))
                for term, weight in raw_weights.items()
            ]
    posting_counts = Counter(term for term, _, _ in rows)
    return [(*row, posting_counts[row[0]]) for row in rows]


def stream_kb_ingest(data_dir: str) -> list[tuple]:
    existing_passages = {row["passage"] for row in records(data_dir, "text_storage")}
    return [
        (text, len(text))
        for text in {row[3] for row in kb_ingest_documents(data_dir)}
        - existing_passages
    ]


def rooms_label_profile(data_dir: str) -> list[tuple]:
    feature_names = [
        "name_length",
        "word_count",
        "unique_words",
        "amenity_count",
        *[f"has_{name}" for name in CATEGORIES],
    ]
    values = np.array(
        [[*row[1:4], *row[5:]] for row in rooms_keyword_features(data_dir)]
    )
    labels = np.array([room["unmatched"] for room in records(data_dir, "rooms")])
    means = (values[labels == label].mean(axis=0).tolist() for label in (0, 1))
    return list(zip([*feature_names, "completeness_score"], *means))
