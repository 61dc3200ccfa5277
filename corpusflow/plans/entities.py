"""Entity-typing jobs: decoding and encoding entity names, and character-level networks."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.decoding import percent_decode
from corpusflow.operators import encoding as enc
from corpusflow.operators import neural as nn
from corpusflow.session import materialize, new_run_dir
from corpusflow.sources.sinks import load_model_tables, save_model_tables, write_class_probs
from corpusflow.sources.store import exists
from corpusflow.sources.tables import read_table

MAX_LEN = 10


def decoded_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return enc.decode_entities(read_table(spark, data_dir, "entity_names"))


def char_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return enc.char_vocabulary(decoded_entities(spark, data_dir))


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return enc.label_vocabulary(decoded_entities(spark, data_dir))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return enc.vocabulary_coverage(decoded_entities(spark, data_dir))


def encoded_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded rows with char_ids, width, label_ids, target and n_classes."""
    dec = decoded_entities(spark, data_dir)
    with_chars = enc.with_char_ids(dec, enc.char_vocabulary(dec), MAX_LEN)
    return enc.with_label_ids(with_chars, enc.label_vocabulary(dec))


def entity_char_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    dec = decoded_entities(spark, data_dir)
    return enc.with_char_ids(dec, enc.char_vocabulary(dec), MAX_LEN).select("row_id", "split", "char_ids")


def entity_label_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    dec = decoded_entities(spark, data_dir)
    return enc.with_label_ids(dec, enc.label_vocabulary(dec)).select("row_id", "split", "label_ids", "target")


def one_hot_char_features(spark: SparkSession, data_dir: str) -> DataFrame:
    dec = decoded_entities(spark, data_dir)
    ids = enc.with_char_ids(dec, enc.char_vocabulary(dec), MAX_LEN)
    return enc.one_hot_layouts(ids, MAX_LEN).select("row_id", "split", "mlp", "lstm")


# ---------------------------------------------------------------- reference SQL

_DECODE = """
dec AS (SELECT row_id, split, entity,
   coalesce(list_filter(list_transform(string_split(label, ','), lambda x: regexp_replace(x, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')), lambda x: x <> ''), []::VARCHAR[]) AS labels,
   regexp_replace(
     CASE WHEN NOT regexp_matches(entity, '%([^0-9A-Fa-f]|.[^0-9A-Fa-f]|.?$)') AND decoded_ok THEN decoded ELSE entity END,
     '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g') AS name
 FROM (SELECT *, TRY(url_decode(replace(entity, '+', '%2B'))) AS decoded,
              TRY(url_decode(replace(entity, '+', '%2B'))) IS NOT NULL
                AND length(TRY(url_decode(replace(entity, '+', '%2B')))) - length(replace(TRY(url_decode(replace(entity, '+', '%2B'))), '�', ''))
                    <= length(entity) - length(replace(entity, '�', '')) + (length(entity) - length(replace(upper(entity), '%EF%BF%BD', ''))) // 9
                AS decoded_ok
       FROM entity_names))"""

DECODED_ENTITIES_SQL = f"WITH {_DECODE}\nSELECT row_id, split, name, labels FROM dec"
_VOCAB = f"""{_DECODE},
chars AS (SELECT DISTINCT unnest(string_split(name, '')) AS ch FROM dec),
cv AS (SELECT ' ' AS char, 0 AS char_id
       UNION ALL SELECT ch, (row_number() OVER (ORDER BY ch COLLATE "C"))::INTEGER FROM chars WHERE ch <> ' ' AND ch <> ''),
lv AS (SELECT label, (row_number() OVER (ORDER BY label COLLATE "C") - 1)::INTEGER AS label_id
       FROM (SELECT DISTINCT unnest(labels) AS label FROM dec WHERE split IN ('train', 'valid')))"""
CHAR_VOCABULARY_SQL = f"WITH {_VOCAB}\nSELECT char, char_id::INTEGER AS char_id FROM cv"
LABEL_VOCABULARY_SQL = f"WITH {_VOCAB}\nSELECT label, label_id FROM lv"
ENTITY_CHAR_IDS_SQL = f"""WITH {_VOCAB},
m AS (SELECT map_from_entries(list(struct_pack(k := char, v := char_id))) AS m FROM cv)
SELECT row_id, split,
       list_transform(list_filter(string_split(name, ''), lambda c: c <> '')[1:10], lambda c: map_extract_value(m, c))::INTEGER[] AS char_ids
FROM dec CROSS JOIN m"""
ENTITY_LABEL_TARGETS_SQL = f"""WITH {_VOCAB},
m AS (SELECT coalesce(map_from_entries(list(struct_pack(k := label, v := label_id))), MAP {{}}) AS m, count(*) AS k FROM lv),
ids AS (SELECT row_id, split, k, list_transform(labels, lambda x: coalesce(map_extract_value(m, x), 0))::INTEGER[] AS label_ids
        FROM dec CROSS JOIN m)
SELECT row_id, split, label_ids,
       list_transform(range(0, k), lambda i: CASE WHEN list_contains(label_ids, i) THEN 1 ELSE 0 END)::INTEGER[] AS target
FROM ids"""
VOCABULARY_COVERAGE_SQL = f"""WITH {_VOCAB},
per AS (SELECT DISTINCT split, ch FROM (SELECT split, unnest(string_split(name, '')) AS ch FROM dec) WHERE ch <> '')
SELECT count(*) FILTER (WHERE split = 'train')::BIGINT AS train_chars,
       count(*) FILTER (WHERE split = 'valid')::BIGINT AS valid_chars,
       count(*) FILTER (WHERE split = 'test')::BIGINT AS test_chars,
       (SELECT count(*) FROM (SELECT ch FROM per WHERE split = 'test' EXCEPT SELECT ch FROM per WHERE split IN ('train', 'valid')))::BIGINT AS test_only_chars,
       (SELECT count(*) FROM lv)::BIGINT AS n_labels
FROM per"""


# ---------------------------------------------------------------- networks


EPOCHS = 15
BATCH = 64
RATE = 0.5
HIDDEN = 50
SEED = 42
_log = logging.getLogger("corpusflow.entities")


def _encoded(spark: SparkSession, data_dir: str, known: tuple[str, ...] = ("train", "valid", "test")) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Every entity row encoded (written once to the checkpoint folder), and the vocabularies; characters are those of the ``known`` splits."""
    # Decoded once: both vocabularies and the encoder read the written rows.
    dec = materialize(decoded_entities(spark, data_dir), "entities-decoded")
    cv, lv = enc.char_vocabulary(dec.where(F.col("split").isin(*known))), enc.label_vocabulary(dec)
    encoded = enc.with_label_ids(enc.with_char_ids(dec, cv, MAX_LEN, nn.PAD), lv)
    encoded = materialize(
        encoded.select("row_id", "split", "name", "labels", "char_ids", "target", "width", "n_classes"), "entities-encoded"
    )
    return encoded, {"chars": cv, "labels": lv}


def _folds(encoded: DataFrame):
    """Train, valid and test rows, the number of character ids and of classes."""
    sizes = encoded.select("width", "n_classes").first()
    usable = (F.col("name") != "") & (F.size("labels") > 0)
    train = encoded.filter((F.col("split") == "train") & usable)
    valid = encoded.filter((F.col("split") == "valid") & usable)
    test = encoded.filter(F.col("split") == "test")
    return train, valid, test, int(sizes["width"]), int(sizes["n_classes"])


def _network_inputs(spark: SparkSession, data_dir: str):
    return _folds(_encoded(spark, data_dir)[0])


def _fit(spark, data_dir, kind: str, known: tuple[str, ...] = ("train", "valid", "test")):
    encoded, vocabularies = _encoded(spark, data_dir, known)
    train, valid, _, width, k = _folds(encoded)
    net = nn.make_network(kind, width, k, hidden=(HIDDEN,) if kind == "mlp" else HIDDEN, max_len=MAX_LEN)
    result = nn.train(train, valid, net, EPOCHS, BATCH, RATE, seed=SEED)
    for epoch, loss, acc in result.history:
        _log.info("%s epoch %d: validation loss %.6f, accuracy %.4f", kind, epoch, loss, acc)
    return net, result, encoded, vocabularies


def _params_table(spark: SparkSession, params: dict) -> DataFrame:
    """One row per weight tensor: name, shape and flattened values."""
    rows = [(k, list(v.shape), v.ravel().tolist()) for k, v in params.items()]
    return spark.createDataFrame(rows, "name STRING, shape ARRAY<INT>, value ARRAY<DOUBLE>")


def _entity_typing(spark, data_dir, kind, out_dir=None, model_dir=None) -> DataFrame:
    net, result, encoded, vocabularies = _fit(spark, data_dir, kind)
    out_dir = out_dir or new_run_dir(spark, f"{kind}-probabilities")
    write_class_probs(nn.predict(encoded.where("split = 'test'"), net, result.params, "char_ids"), out_dir)
    if model_dir:
        _save_network(spark, model_dir, net, result, vocabularies)
    return spark.read.parquet(out_dir)


def _save_network(spark: SparkSession, model_dir: str, net, result: nn.TrainResult, vocabularies: dict[str, DataFrame]) -> None:
    """Weights, settings and vocabularies together, all that scoring needs."""
    settings = {"kind": net.kind, "width": net.width, "n_classes": net.n_classes, "best_epoch": result.best_epoch,
                "shapes": {k: list(v.shape) for k, v in result.params.items()}}
    save_model_tables(spark, model_dir, {"params": _params_table(spark, result.params), **vocabularies}, settings)


def load_network(spark: SparkSession, model_dir: str):
    """(network, params) from a model saved by an entity-typing job."""
    tables, settings = load_model_tables(spark, model_dir, ["params"])
    kind = settings["kind"]
    net = nn.make_network(kind, settings["width"], settings["n_classes"], hidden=(HIDDEN,) if kind == "mlp" else HIDDEN, max_len=MAX_LEN)
    params = {r["name"]: np.asarray(r["value"]).reshape(r["shape"]) for r in tables["params"].collect()}
    return net, params


def score_with_saved_model(spark: SparkSession, names: DataFrame, model_dir: str) -> DataFrame:
    """(row_id, name, probs) for any names (row_id, entity), scored by a saved network with its own character ids.

    A character that the network doesn't know counts as none.
    """
    net, params = load_network(spark, model_dir)
    chars = load_model_tables(spark, model_dir, ["chars"])[0]["chars"]
    rows = enc.with_char_ids(names.select("row_id", percent_decode(F.col("entity")).alias("name")), chars, MAX_LEN, nn.PAD)
    return nn.predict(rows, net, params, "char_ids", keep=("name",))


def name_typing_saved_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """(name, label, p): the most probable type of every held-out name and every page title, by a stored character MLP.

    A model already in ``model_dir`` is used as it is, without reading training rows. Else one that knows the characters and
    labels of training and validation rows is fitted and stored there (in a fresh folder by default).
    """
    model_dir = model_dir or new_run_dir(spark, "name-model")
    if not exists(f"{model_dir}/_settings/_SUCCESS"):
        net, result, _, vocabularies = _fit(spark, data_dir, "mlp", ("train", "valid"))
        _save_network(spark, model_dir, net, result, vocabularies)
    pages = read_table(spark, data_dir, "adjacency")
    names = read_table(spark, data_dir, "entity_names").where("split = 'test'").select("entity").union(
        pages.select("node")).union(pages.select(F.explode("neighbors"))).where("entity IS NOT NULL")
    # Spellings that decode to one name are one name.
    distinct = names.distinct().groupBy(percent_decode(F.col("entity"))).agg(F.min("entity").alias("entity"))
    scored = score_with_saved_model(spark, distinct.select(F.xxhash64("entity").alias("row_id"), "entity"), model_dir)
    labels = load_model_tables(spark, model_dir, ["labels"])[0]["labels"]
    by_id = labels.agg(F.array_sort(F.collect_list(F.struct("label_id", "label")))).scalar()
    p = F.array_max("probs")
    return scored.select("name", p.alias("p"), F.array_position("probs", p).cast("int").alias("best"), by_id.alias("labels")).select(
        "name", F.element_at("labels", F.col("best"))["label"].alias("label"), "p")


def mlp_entity_typing(spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """(row_id, probs) for test names from the best-epoch character MLP."""
    return _entity_typing(spark, data_dir, "mlp", out_dir, model_dir)


def lstm_entity_typing(spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """(row_id, probs) for test names from the best-epoch character LSTM."""
    return _entity_typing(spark, data_dir, "lstm", out_dir, model_dir)


def _score_all(spark, data_dir, kind) -> DataFrame:
    net, result, encoded, _ = _fit(spark, data_dir, kind)
    return nn.predict(encoded, net, result.params, "char_ids", keep=("split",))


def mlp_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, split, probs): every entity row scored by the trained MLP."""
    return _score_all(spark, data_dir, "mlp")


def lstm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, split, probs): every entity row scored by the trained LSTM."""
    return _score_all(spark, data_dir, "lstm")


def network_batch_gradients(spark: SparkSession, data_dir: str, kind: str = "mlp") -> DataFrame:
    """(name, idx, grad): mean loss gradient of the seeded initial network over training rows."""
    train, _, _, width, k = _network_inputs(spark, data_dir)
    net = nn.make_network(kind, width, k, hidden=(HIDDEN,) if kind == "mlp" else HIDDEN, max_len=MAX_LEN)
    return nn.batch_gradients(train, net, net.init(SEED), "char_ids")


def lstm_batch_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """(name, idx, grad): mean loss gradient of the seeded initial LSTM over training rows."""
    return network_batch_gradients(spark, data_dir, kind="lstm")


def best_epoch_selection(spark: SparkSession, data_dir: str, kind: str = "mlp") -> DataFrame:
    """(epoch, loss, accuracy, is_best): validation scores of every epoch; the earliest least loss wins."""
    _, result, _, _ = _fit(spark, data_dir, kind)
    rows = [(e, float(l), float(a), e == result.best_epoch) for e, l, a in result.history]
    return spark.createDataFrame(rows, "epoch INT, loss DOUBLE, accuracy DOUBLE, is_best BOOLEAN")


def minibatch_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "entity_names").filter(F.col("split") == "train")
    return nn.assign_minibatches(train, EPOCHS, BATCH, SEED)


def embedding_mlp_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """(vec_id, label, probs): a ReLU MLP on the dense embedding vectors.

    Test rows have vec_id % 5 = 0 and validation rows 1; rows with a null label or a vector
    length other than the most common one are skipped.
    """
    emb = read_table(spark, data_dir, "embeddings").filter(F.col("label").isNotNull())
    length = emb.groupBy(F.size("embedding").alias("len")).count().orderBy(F.desc("count"), "len").first()["len"]
    emb = emb.filter(F.size("embedding") == length)
    fold = F.pmod(F.col("vec_id"), F.lit(5))
    train = emb.filter(fold > 1)
    classes = [r["label"] for r in train.select("label").distinct().orderBy("label").collect()]
    cls = F.array(*[F.lit(c) for c in classes])
    with_target = emb.withColumn(
        "target", F.transform(cls, lambda c: (F.col("label") == c).cast("int"))
    ).withColumn("x", F.col("embedding").cast("array<double>"))
    with_target = materialize(with_target, "embeddings-encoded")
    net = nn.CharMLP(length, len(classes), hidden=(HIDDEN,), dense_input=True)
    result = nn.train(
        with_target.filter(fold > 1), with_target.filter(fold == 1), net, EPOCHS, BATCH, RATE, seed=SEED,
        input_col="x", id_col="vec_id",
    )
    probs = nn.predict(with_target.filter(fold == 0), net, result.params, "x", id_col="vec_id")
    best = F.array_position("probs", F.array_max("probs")) - 1
    return probs.select("vec_id", cls[best].alias("label"), "probs")
