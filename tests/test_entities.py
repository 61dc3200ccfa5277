"""Entity encoders and the character networks."""

import os

import numpy as np
import pytest
from corpusflow.plans import entities


def _raw(spark, rows):
    return spark.createDataFrame(rows, "row_id BIGINT, split STRING, entity STRING, label STRING")


def test_one_hot_matches_ids(spark, sf_small):
    ids = {r.row_id: r.char_ids for r in entities.entity_char_ids(spark, sf_small).collect()}
    width = 1 + max(r.char_id for r in entities.char_vocabulary(spark, sf_small).collect())
    for r in entities.one_hot_char_features(spark, sf_small).limit(50).collect():
        c = ids[r.row_id]
        mlp = np.zeros((10, width), dtype=int)
        for t, i in enumerate(c):
            mlp[t, i] = 1
        assert r.mlp == mlp.ravel().tolist()
        assert r.lstm == mlp[::-1].tolist()


def test_minibatch_laws(spark, sf_small):
    a = entities.minibatch_assignment(spark, sf_small).collect()
    n_train = spark.read.parquet(os.path.join(sf_small, "entity_names.parquet")).filter("split = 'train'").count()
    assert len(a) == 15 * n_train
    seen = {(r.epoch, r.batch, r.pos) for r in a}
    assert len(seen) == len(a)
    for e in range(1, 16):
        rows = [r for r in a if r.epoch == e]
        assert sorted(r.batch * 64 + r.pos for r in rows) == list(range(n_train))
    first = {r.row_id: (r.batch, r.pos) for r in a if r.epoch == 1}
    second = {r.row_id: (r.batch, r.pos) for r in a if r.epoch == 2}
    assert first != second
    again = {(r.row_id, r.epoch, r.batch, r.pos) for r in entities.minibatch_assignment(spark, sf_small).repartition(3).collect()}
    assert again == {(r.row_id, r.epoch, r.batch, r.pos) for r in a}


@pytest.mark.parametrize("job", [entities.mlp_entity_typing, entities.lstm_entity_typing])
def test_networks_beat_majority_and_sum_to_one(spark, data_root, job):
    data_dir = os.path.join(data_root, "sf0.01")
    probs = job(spark, data_dir).collect()
    _, _, test, _, _ = entities._network_inputs(spark, data_dir)
    target = {r.row_id: r.target for r in test.collect()}
    train = entities._network_inputs(spark, data_dir)[0].collect()
    counts = np.sum([r.target for r in train], axis=0)
    top = int(np.argmax(counts))
    majority = np.mean([target[r][top] > 0 for r in target])
    hits = np.mean([target[r.row_id][int(np.argmax(r.probs))] > 0 for r in probs])
    assert len(probs) == len(target)
    assert max(abs(sum(r.probs) - 1) for r in probs) < 1e-6
    assert hits > majority


def test_saved_model_scores_like_the_trained_one(spark, sf_small, tmp_path):
    model_dir = str(tmp_path / "model")
    probs = {r.row_id: r.probs for r in entities.mlp_entity_typing(spark, sf_small, model_dir=model_dir).collect()}
    names = spark.read.parquet(os.path.join(sf_small, "entity_names.parquet")).where("split = 'test'")
    again = {r.row_id: r.probs for r in entities.score_with_saved_model(spark, names, model_dir).collect()}
    assert probs.keys() == again.keys()
    for k in probs:
        assert again[k] == pytest.approx(probs[k], abs=1e-12)
    unseen = spark.createDataFrame([(1, "New_%E2%82%AC_name \U0001F600"), (2, ""), (3, None)], "row_id long, entity string")
    found = entities.score_with_saved_model(spark, unseen, model_dir).collect()
    assert sorted(r.row_id for r in found) == [1, 2, 3] and all(sum(r.probs) == pytest.approx(1) for r in found)


def _plain_lstm(params, ids, width):
    """Class probabilities of one name, a step and a gate at a time."""
    def gate(k, x, h):
        cut = slice(k * len(h), (k + 1) * len(h))
        return x @ params["Wx"][:, cut] + h @ params["Uh"][:, cut] + params["b"][cut]

    h = c = np.zeros(len(params["Uh"]))
    for step in range(9, -1, -1):
        x = np.zeros(width)
        if step < len(ids):
            x[ids[step]] = 1
        i, f, o = (1 / (1 + np.exp(-gate(k, x, h))) for k in range(3))
        c = f * c + i * np.tanh(gate(3, x, h))
        h = o * np.tanh(c)
    e = np.exp(np.maximum(h @ params["W2"] + params["b2"], 0))
    return e / e.sum()


def test_lstm_scores_every_name_as_the_saved_weights_do(spark, sf_small, tmp_path):
    entities.lstm_entity_typing(spark, sf_small, model_dir=str(tmp_path / "model"))
    net, params = entities.load_network(spark, str(tmp_path / "model"))
    ids = {r.row_id: r.char_ids[:10] for r in entities._encoded(spark, sf_small)[0].collect()}
    got = {r.row_id: r.probs for r in entities.lstm_predict(spark, sf_small).collect()}
    assert got.keys() == ids.keys()
    for row in sorted(got)[::5]:
        assert got[row] == pytest.approx(_plain_lstm(params, ids[row], net.width), abs=1e-9)


def test_best_epoch_is_the_earliest_of_least_loss(spark, sf_small):
    epochs = {r.epoch: r for r in entities.best_epoch_selection(spark, sf_small).collect()}
    assert sorted(epochs) == list(range(1, 16))
    least = min(r.loss for r in epochs.values())
    [best] = [e for e, r in epochs.items() if r.is_best]
    assert best == min(e for e, r in epochs.items() if r.loss == least)
    probs = {r.row_id: r.probs for r in entities.mlp_predict(spark, sf_small).where("split = 'valid'").collect()}
    valid = entities._network_inputs(spark, sf_small)[1].collect()
    assert epochs[best].loss == pytest.approx(np.mean([-np.log(probs[r.row_id]) @ np.array(r.target) for r in valid]), abs=1e-9)


def test_embedding_classifier_beats_majority(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    labels = {r.vec_id: r.label for r in spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")).collect()}
    rows = entities.embedding_mlp_classifier(spark, data_dir).collect()
    assert {r.vec_id for r in rows} == {i for i, label in labels.items() if i % 5 == 0 and label is not None}
    train = [label for i, label in labels.items() if i % 5 > 1 and label is not None]
    common = max(set(train), key=lambda c: (train.count(c), -c))
    assert np.mean([labels[r.vec_id] == r.label for r in rows]) > np.mean([labels[r.vec_id] == common for r in rows])
    assert max(abs(sum(r.probs) - 1) for r in rows) < 1e-6


def test_new_names_typed_with_a_stored_model(spark, data_root, tmp_path):
    data_dir, model = os.path.join(data_root, "sf0.01"), str(tmp_path / "model")
    rows = entities.name_typing_saved_model(spark, data_dir, model).collect()
    typed = {r.name: (r.label, r.p) for r in rows}
    assert len(typed) == len(rows)
    decoded = entities.decoded_entities(spark, data_dir).collect()
    titles = {n for r in spark.read.parquet(os.path.join(data_dir, "adjacency.parquet")).collect() for n in [r.node, *r.neighbors]}
    test = [r for r in decoded if r.split == "test"]
    assert typed.keys() >= {r.name for r in test} and len(typed) <= len(titles) + len({r.name for r in test})
    known = {y for r in decoded if r.split != "test" for y in r.labels}
    assert all(label in known and p >= 1 / len(known) - 1e-6 for label, p in typed.values())
    train = [y for r in decoded if r.split == "train" for y in r.labels]
    common = max(known, key=train.count)
    assert sum(typed[r.name][0] in r.labels for r in test) > sum(common in r.labels for r in test)
    again = entities.name_typing_saved_model(spark, data_dir, model).collect()
    assert {r.name: r.label for r in again} == {n: label for n, (label, _) in typed.items()}
    # made-up names: alike in ten characters, and unlike only in characters that the model has never seen
    names = [(1, "Abcdefghij"), (2, "Abcdefghijklm"), (3, "Ab\u4e00"), (4, "Ab\u4e01")]
    probs = {r.row_id: r.probs for r in entities.score_with_saved_model(spark, spark.createDataFrame(names, "row_id long, entity string"), model).collect()}
    assert probs[1] == pytest.approx(probs[2], abs=1e-9) and probs[3] == pytest.approx(probs[4], abs=1e-9)


def test_every_name_is_scored(spark, sf_small):
    rows = spark.read.parquet(os.path.join(sf_small, "entity_names.parquet")).select("row_id", "split").collect()
    assert sorted((r.row_id, r.split) for r in entities.mlp_predict(spark, sf_small).collect()) == sorted(map(tuple, rows))
