"""corpusflow: text, n-gram, graph and learning jobs expressed as Spark DataFrame plans.

Sub-packages:
    functions  -- column expressions (tokenizers, label parsing, feature hashing, decoding)
    sources    -- explicit-schema readers, ingest with quarantine, and text/Parquet sinks
    operators  -- DataFrame -> DataFrame operators (counting, Naive Bayes, phrases,
                  co-occurrence, personalised PageRank, logistic regression, encoders, networks)
    plans      -- end-to-end jobs taking (spark, data_dir)
    streaming  -- Structured Streaming versions of the counting and online-learning jobs
"""

__version__ = "0.1.0"
