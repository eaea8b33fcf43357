"""Operators for preparing language-model training data at corpus scale.

Quality and toxicity scoring, exact and near duplicates, source mixing, tokenising, chat
formatting, language-model scores and embedding duplicates. Each module holds one operator
with its general interface and the job that applies it to a folder of tables.
"""
