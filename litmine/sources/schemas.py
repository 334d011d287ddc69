"""Fixed schemas of the inputs.  Reading with an explicit schema skips
inference, prunes columns at the scan and fails fast on a changed layout."""

from pyspark.sql import types as T

ARTICLE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

DESCRIPTORS = T.StructType([
    T.StructField("descriptor_ui", T.StringType()),
    T.StructField("descriptor_name", T.StructType([T.StructField("string", T.StringType())])),
    T.StructField("tree_number_list", T.StructType([
        T.StructField("tree_number", T.ArrayType(T.StringType()))])),
    T.StructField("date_created", T.TimestampType()),
    T.StructField("record_pos", T.LongType()),
])

VOCAB_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("chemicals", T.ArrayType(T.StringType())),
    T.StructField("diseases", T.ArrayType(T.StringType())),
    T.StructField("proteins", T.ArrayType(T.StringType())),
])

WORD_VECTORS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

POS_LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("n", T.LongType()),
])

REVISION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("contributor", T.StringType()),
    T.StructField("text", T.StringType()),
])

WIKI_DUMP = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ns", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("redirect", T.StringType()),
    T.StructField("revision", T.ArrayType(REVISION)),
])

TAGGED_TOKENS = T.StructType([
    T.StructField("seq_id", T.LongType()),
    T.StructField("tok_idx", T.IntegerType()),
    T.StructField("token", T.StringType()),
    T.StructField("label", T.StringType()),
])

BY_NAME = {
    "article_files": ARTICLE_FILES,
    "descriptors": DESCRIPTORS,
    "vocab_files": VOCAB_FILES,
    "word_vectors": WORD_VECTORS,
    "pos_lexicon": POS_LEXICON,
    "wiki_dump": WIKI_DUMP,
    "tagged_tokens": TAGGED_TOKENS,
}
