"""Batch retrieval over a DataFrame of questions.

Questions have ``question_id`` and ``question`` columns, and passages have ``passage_id`` and ``passage``; both may
have an ``embedding``. Ranked results have ``question_id``, ``result_rank``, ``passage_id`` and ``score``.
"""
