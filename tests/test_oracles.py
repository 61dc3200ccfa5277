"""Every job with a reference SQL statement equals DuckDB over the same tables."""

import os

import pytest

from corpusflow.plans import abstracts, careers, documents, entities, links, newswire, ngrams
from tests.oracle import assert_matches

CASES = [
    (newswire.nb_counter_training, newswire.NB_COUNTERS_SQL),
    (newswire.nb_local_counter_training, newswire.NB_CAT_COUNTERS_SQL),
    (newswire.word_count, newswire.WORD_COUNT_SQL),
    (newswire.nb_train_classify_evaluate, newswire.NB_ACCURACY_SQL),
    (newswire.nb_classify, newswire.NB_CLASSIFY_SQL),
    (newswire.labeled_docs_ingest, newswire.LABELED_DOCS_INGEST_SQL),
    (newswire.alnum_tokens, newswire.ALNUM_TOKENS_SQL),
    (newswire.lower_tokens, newswire.LOWER_TOKENS_SQL),
    (newswire.cat_label_filter, newswire.CAT_LABEL_FILTER_SQL),
    (newswire.label_token_pairs, newswire.LABEL_TOKEN_PAIRS_SQL),
    (newswire.nb_event_counts, newswire.NB_EVENT_COUNTS_SQL),
    (newswire.nb_label_stats, newswire.NB_LABEL_STATS_SQL),
    (newswire.nb_vocabulary_size, newswire.NB_VOCABULARY_SIZE_SQL),
    (newswire.word_label_count_maps, newswire.WORD_LABEL_COUNT_MAPS_SQL),
    (newswire.nb_token_likelihoods, newswire.NB_TOKEN_LIKELIHOODS_SQL),
    (newswire.nb_label_scores, newswire.NB_LABEL_SCORES_SQL),
    (documents.doc_language_nb, documents.DOC_LANGUAGE_NB_SQL),
    (careers.cooccurrence_query_counts, careers.COOCCURRENCE_QUERY_COUNTS_SQL),
    (careers.cooccurrence_pairs, careers.COOCCURRENCE_PAIRS_SQL),
    (careers.all_pair_counts, careers.ALL_PAIR_COUNTS_SQL),
    (careers.related_organisations, careers.RELATED_ORGANISATIONS_SQL),
    (ngrams.phrase_finding, ngrams.PHRASE_FINDING_SQL),
    (ngrams.bigram_counts_ingest, ngrams.BIGRAM_COUNTS_INGEST_SQL),
    (ngrams.stopword_set, ngrams.STOPWORD_SET_SQL),
    (ngrams.stopword_filtered_bigrams, ngrams.STOPWORD_FILTERED_BIGRAMS_SQL),
    (ngrams.period_split_counts, ngrams.PERIOD_SPLIT_COUNTS_SQL),
    (ngrams.phrase_corpus_stats, ngrams.PHRASE_CORPUS_STATS_SQL),
    (ngrams.phrase_word_counts, ngrams.PHRASE_WORD_COUNTS_SQL),
    (ngrams.phrase_scores, ngrams.PHRASE_SCORES_SQL),
    (ngrams.phrase_scores_fg_second_word, ngrams.PHRASE_SCORES_FG_SECOND_WORD_SQL),
    (ngrams.phrases_every_decade, ngrams.PHRASES_EVERY_DECADE_SQL),
    (ngrams.phrase_finding_decades_stats, ngrams.PHRASE_FINDING_DECADES_STATS_SQL),
    (ngrams.word_company_shift, ngrams.WORD_COMPANY_SHIFT_SQL),
    (links.adjacency_edges, links.ADJACENCY_EDGES_SQL),
    (links.node_out_degrees, links.NODE_OUT_DEGREES_SQL),
    (links.ppr_push_rounds, links.PPR_PUSH_ROUNDS_SQL),
    (links.personalized_pagerank, links.PERSONALIZED_PAGERANK_SQL),
    (links.community_support_edges, links.COMMUNITY_SUPPORT_EDGES_SQL),
    (links.sweep_profile, links.SWEEP_PROFILE_SQL),
    (links.local_community, links.LOCAL_COMMUNITY_SQL),
    (abstracts.hashed_features, abstracts.HASHED_FEATURES_SQL),
    (abstracts.one_vs_rest_targets, abstracts.ONE_VS_REST_TARGETS_SQL),
    (abstracts.class_vocabulary, abstracts.CLASS_VOCABULARY_SQL),
    (abstracts.logreg_batch_update, abstracts.LOGREG_BATCH_UPDATE_SQL),
    (entities.decoded_entities, entities.DECODED_ENTITIES_SQL),
    (entities.char_vocabulary, entities.CHAR_VOCABULARY_SQL),
    (entities.label_vocabulary, entities.LABEL_VOCABULARY_SQL),
    (entities.vocabulary_coverage, entities.VOCABULARY_COVERAGE_SQL),
    (entities.entity_char_ids, entities.ENTITY_CHAR_IDS_SQL),
    (entities.entity_label_targets, entities.ENTITY_LABEL_TARGETS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_matches(job(spark, data_dir), sql, data_dir)
