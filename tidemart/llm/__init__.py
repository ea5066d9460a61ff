"""Preparing text corpora and vectors for training language models.

Each module holds one operation on Spark DataFrames together with the job that
applies it to the tables of a data folder:

* ``quality``      - documents kept or rejected by a table of thresholds.
* ``simhash``      - near-duplicate documents grouped by SimHash fingerprints.
* ``secrets``      - passwords, keys and random strings found in texts.
* ``toxicity``     - a toxicity classifier that ignores neutral group mentions.
* ``packing``      - token sequences filled from several sources in proportion.
* ``byte_bpe``     - byte-level BPE encoding and decoding.
* ``resharding``   - rows moved between shards at the least cost in bytes.
* ``chat``         - conversations formatted for training with a loss mask.
* ``url_rules``    - web addresses judged by nested allow and block rules.
* ``sequence_fitting`` - whole documents packed into as few sequences as possible.
* ``collocations`` - phrases whose words stand together oftener than by chance.
* ``hard_negatives`` - rows of another label that score nearly as high as a positive.
* ``vector_search``- exact inner-product search over an impact-ordered index.
"""
