"""Jobs over whole stored tables: each takes a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearspark.llm import chat_format, decontamination, language, manifest, mixing, near_duplicates, ngrams, repeated_lines, search, sharding, token_counts, token_store, vector_duplicates
from wearspark.sources.tables import new_workspace, read_table

SOURCE_WEIGHTS = [1.0, 2.0, 3.0]
SHARDS = 40
COUNT_TOKENIZER, TOKEN_LIMIT = "byte_bpe_50k.json", 512
#: Joins no text across white space. Each document ends with id 1.
STORE_TOKENIZER, STORE_END_ID = "word_bpe_49k.json", 1


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and which items they come from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.with_matches(docs, read_table(spark, tables_dir, "benchmark"), "matches").select("doc_id", "matches")
    ids = F.array_sort(F.transform("matches.item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "matches.n_words",
        "matches.n_hit",
        F.size("matches.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.contaminated(F.col("matches")).alias("contaminated"),
        "matches.longest_hit",
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and the one document kept of each."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of every document that a mix of all sources by weight takes."""
    docs = read_table(spark, tables_dir, "documents")
    chosen = mixing.choose_copies(docs, SOURCE_WEIGHTS, mixing.word_count(F.col("text")))
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, in shards of equal row counts that readers can skip by metadata."""
    placed = sharding.place_in_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def store_tokens(docs: DataFrame) -> DataFrame:
    """Write documents as token ids, and report each one's place, length and checksum as read back by its key."""
    path = f"{new_workspace(docs.sparkSession, 'tokens')}/blocks"
    token_store.write_token_store(docs, path, token_store.tokenizer_file(STORE_TOKENIZER), STORE_END_ID)
    return token_store.stored_documents(docs.sparkSession, path).withColumnRenamed("key", "doc_id")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place, length and checksum of every document in a store of token ids."""
    return store_tokens(read_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bytes and tokens of every document, and whether it exceeds the length that a model reads at once."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, "n_tokens", token_store.tokenizer_file(COUNT_TOKENIZER))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counted.select("doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them so that the rest can test it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.filter(~held_out))
    found = language.with_language(docs.select("doc_id", "text"), "found", model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and report what reading them back gives, as sizes and checksums."""
    chats = chat_format.format_chats(conversations)
    read = chats.select(
        "conv_id", "valid", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.learnt_text(F.col("segments")).alias("learnt")
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links of every embedding to others of its label, and the one vector kept of each group."""
    return vector_duplicates.vector_groups(read_table(spark, tables_dir, "embeddings"))


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of every document that nearly repeat an earlier line of the corpus."""
    return repeated_lines.repeated_lines(read_table(spark, tables_dir, "documents"))


def audited_copies(docs: DataFrame, received: DataFrame) -> DataFrame:
    """Check received copies of documents against a manifest of the originals, by each one's proof."""
    path = f"{new_workspace(docs.sparkSession, 'manifest')}/tree"
    manifest.write_manifest(docs, path)
    proved = manifest.with_proofs(received.select("doc_id", manifest.row_digest().alias("received")), "proof", path)
    folded = proved.withColumn("folded_root", manifest.fold(F.col("received"), F.col("proof.runs")))
    return folded.select(
        "doc_id",
        "proof.leaf",
        "proof.subroot",
        "proof.root",
        F.sha2(manifest.siblings(F.col("proof.runs")).cast("binary"), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("proof.root")).alias("verified"),
    )


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    path = f"{new_workspace(spark, 'search')}/index"
    search.write_index(read_table(spark, tables_dir, "documents"), path)
    return search.search(spark, path, read_table(spark, tables_dir, "benchmark"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a language model learnt from four fifths of them, so that the rest can test it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = ngrams.train(docs.filter(~held_out), f"{new_workspace(spark, 'ngrams')}/counts")
    scored = ngrams.with_likelihood(docs, "found", model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.tokens").alias("n_tokens"),
        F.col("found.known").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("found.unigram_log10").alias("base_score"),
        F.col("found.log10").alias("score"),
    )
