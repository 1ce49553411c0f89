"""Tests comparing the token-counting automaton with reference WordPiece tokenizers."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from feedloom.llm import queries, vocabularies
from feedloom.llm.token_counts import PieceCounter, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents

LETTERS = st.text("abc", min_size=1, max_size=4)


def greedy_count(word, pieces):
    count = 0
    while word:
        prefix = "##" if count else ""
        length = max(
            (n for n in range(1, len(word) + 1) if prefix + word[:n] in pieces),
            default=0,
        )
        if not length:
            return 0
        word, count = word[length:], count + 1
    return count


@settings(max_examples=500)
@given(
    st.sets(LETTERS),
    st.sets(LETTERS),
    st.lists(st.text("abc", min_size=1, max_size=12), min_size=5),
)
def test_automaton_counts_match_greedy_tokenization(
    initial_pieces, continuations, words
):
    pieces = initial_pieces | {f"##{piece}" for piece in continuations}
    assert list(map(PieceCounter(pieces).count, words)) == [
        greedy_count(word, pieces) for word in words
    ]


def test_count_tokens_handles_edge_cases_unknown_words_and_long_words(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("sam\n##e\ntext\n,\nx\n##x\n##xxx\n")
    pieces = vocabularies.read_word_pieces(f"{tmp_path}/vocab.txt")
    docs_df = make_documents(
        spark, [*EDGE_CASE_TEXTS, "same,sama", "x" * 3_000_002], n_tokens="old"
    )
    counts = [
        (row.n_words, row.n_tokens, row.n_unknown)
        for row in collect_sorted_by_id(count_tokens(docs_df, pieces).drop("text"))
    ]
    assert counts[:5] == [(0, 0, 0), (0, 0, 0), (0, 0, 0), (1, 1, 0), (2, 2, 2)]
    assert counts[-4:] == [(2, 3, 0), (2, 3, 0), (3, 4, 1), (1, 1_000_002, 0)]
    assert count_tokens(make_documents(spark, []), pieces).isEmpty()


def test_query_counts_match_word_piece_tokenizer(spark, data_dir):
    pieces = vocabularies.read_word_pieces(
        vocabularies.resolve_tokenizer_path(queries.WORD_PIECES_FILE)
    )
    tokenizer = Tokenizer(
        models.WordPiece({piece: n for n, piece in enumerate([*pieces, "[UNK]"])})
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    docs = collect_sorted_by_id(queries.read_corpus_table(spark, data_dir, "documents"))
    count_rows = collect_sorted_by_id(queries.word_piece_counts(spark, data_dir))
    assert [row.n_tokens for row in count_rows] == [
        len(tokenizer.encode(doc.text or "")) for doc in docs
    ]
