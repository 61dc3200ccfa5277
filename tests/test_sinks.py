"""File sinks round-trip: key/value lines, phrase lines, label probabilities and models."""

import os


from corpusflow.plans import newswire, ngrams
from corpusflow.sources.sinks import load_model_tables, save_model_tables, write_label_probs


def _lines(folder):
    out = []
    for f in sorted(os.listdir(folder)):
        if f.startswith("part-"):
            with open(os.path.join(folder, f), encoding="utf-8") as fh:
                out.extend(fh.read().splitlines())
    return out


def test_key_value_round_trip(spark, sf_small, tmp_path):
    out = str(tmp_path / "counts")
    df = newswire.nb_counter_training(spark, sf_small, out_dir=out, num_files=3)
    lines = _lines(out)
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) <= 3
    parsed = {}
    for line in lines:
        k, v = line.rsplit("\t", 1)
        parsed[k] = int(v)
    assert parsed == {r.key: r.n for r in df.collect()}


def test_phrase_lines_best_first(spark, sf_small, tmp_path):
    out, stats = str(tmp_path / "phrases"), str(tmp_path / "stats")
    top = ngrams.phrase_finding(spark, sf_small, out_dir=out, stats_dir=stats).collect()
    lines = _lines(out)
    assert len(lines) == len(top)
    scores = [float(x.rsplit(":", 1)[1]) for x in lines]
    assert scores == sorted(scores, reverse=True)
    assert lines[0].startswith(f"{top[0].w1}-{top[0].w2}:")
    assert os.listdir(stats)


def test_label_prob_lines(spark, tmp_path):
    probs = spark.createDataFrame([(1, "B", 0.25), (1, "A", 0.5), (2, "A", 1e-5), (2, "B", 0.5)], "doc_id BIGINT, label STRING, p DOUBLE")
    out = str(tmp_path / "probs")
    write_label_probs(probs, out, ["A", "B"])
    lines = sorted(_lines(out))
    parsed = [[(x.split("\t")[0], float(x.split("\t")[1])) for x in line.split(",")] for line in lines]
    assert sorted(parsed) == sorted([[("A", 0.5), ("B", 0.25)], [("A", 1e-5), ("B", 0.5)]])


def test_model_tables_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("W1", 0, 1.5)], "name STRING, idx INT, value DOUBLE")
    save_model_tables(spark, str(tmp_path / "m"), {"params": df}, {"kind": "mlp", "width": 3})
    tables, settings = load_model_tables(spark, str(tmp_path / "m"), ["params"])
    assert settings == {"kind": "mlp", "width": 3}
    assert tables["params"].collect() == df.collect()
