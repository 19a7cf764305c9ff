from __future__ import annotations

import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from casklake.llm import queries
from casklake.llm.token_counts import (
    LongestMatchAutomaton,
    WordPieceVocabulary,
    count_tokens,
    aggregate_token_counts,
)
from tests.llm.texts import create_documents_df, collect_sorted_by_id, read_sample_table
from tests.support import get_query_plan, collect_sorted_rows

VOCABULARY_STRATEGY = st.frozensets(st.text("abc", min_size=1, max_size=5), max_size=25)


def greedy_count(word: str, vocabulary: WordPieceVocabulary) -> int | None:
    count = 0
    while word:
        matching_pieces = list(
            filter(
                word.startswith, vocabulary.continuing if count else vocabulary.opening
            )
        )
        if not matching_pieces:
            return None
        word = word[max(map(len, matching_pieces)) :]
        count = count + 1
    return count


@settings(deadline=None, database=None, max_examples=300)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.lists(st.text("abc", min_size=1, max_size=14), min_size=10),
)
def test_automaton_counts_equal_greedy_longest_match_counts(
    initial_pieces, continuation_pieces, words
):
    vocabulary = WordPieceVocabulary(
        initial_pieces | {"a"}, continuation_pieces | {"a", "b"}
    )
    automaton = LongestMatchAutomaton(vocabulary)
    assert list(map(automaton.pieces_in, words)) == [
        greedy_count(word, vocabulary) for word in words
    ]


def test_counts_and_aggregates_words_tokens_and_unknown_words(spark, tmp_path):
    (tmp_path / "pieces.txt").write_text("un\n##aff\n##able\n##a\n,\n")
    texts = ["Unaffable, unx!", None, "", " \n", "un" + "a" * 200_000]
    counts_df = count_tokens(
        create_documents_df(spark, texts),
        WordPieceVocabulary.load(tmp_path / "pieces.txt"),
        lower_case=True,
    )
    assert [row[2:] for row in collect_sorted_by_id(counts_df)] == [
        (4, 6, 2),
        (0, 0, 0),
        (0, 0, 0),
        (0, 0, 0),
        (1, 200_001, 0),
    ]
    totals_df = aggregate_token_counts(
        counts_df.filter("doc_id < 4").selectExpr(
            "*", "if(doc_id = 0, 'en', NULL) AS lang"
        ),
        ["lang"],
    )
    assert collect_sorted_rows(totals_df) == [
        ("en", 1, 4, 6, 2, 1.5),
        (None, 3, 0, 0, 0, None),
    ]


def test_word_piece_counts_query_matches_reference_tokenizer(
    spark, data_root, piece_model
):
    vocabulary = WordPieceVocabulary.from_piece_model(piece_model)
    data_dir = str(data_root / "sf0.001")
    pieces = {
        "[UNK]",
        *(piece for piece in vocabulary.opening if not piece.startswith("##")),
    }
    pieces |= {f"##{piece}" for piece in vocabulary.continuing}
    model = tokenizers.models.WordPiece(
        dict(zip(pieces, range(len(pieces)))), max_input_chars_per_word=10**6
    )
    reference = tokenizers.Tokenizer(model)
    reference.pre_tokenizer = tokenizers.pre_tokenizers.BertPreTokenizer()
    expected = {
        doc["doc_id"]: len(reference.encode(doc["text"]))
        for doc in read_sample_table(data_dir, "documents")
    }
    result_df = queries.word_piece_counts(spark, data_dir)
    assert {row.doc_id: row.n_tokens for row in result_df.collect()} == expected
    assert "Exchange" not in get_query_plan(result_df)
