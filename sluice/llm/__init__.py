"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames.  The modules:

* ``quality`` compression bands and repetition rules for whole documents;
* ``near_copies`` exact Jaccard join on word n-grams, as document groups;
* ``secrets`` credentials and high-entropy strings, as spans or masked text;
* ``mixing`` sources brought to target shares of the words;
* ``packing`` token sequences filled with as little waste as possible;
* ``language`` language identification by nearest centroid;
* ``toxicity`` calibrated toxicity scores;
* ``fingerprints`` syncmer fingerprints of texts;
* ``sharding`` shards of near equal bytes;
* ``token_store`` compressed token ids with access to single documents.
"""
