"""End-to-end pipeline tests on a corpus with known quality issues. The toxic word and credential are synthetic."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import generate_text, write_corpus
from tests.support import create_df, collect_tuples
from tillbook.llm import queries
from tillbook.llm.tokens import resolve_tokenizer_path
from tillbook.sources.scratch import materialize


def test_each_stage_affects_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 120) + " grobnak" * (doc_id < 60) for doc_id in range(300)
    ]
    texts += [
        texts[100],
        f"{texts[101]} more",
        f"{generate_text(rng, 50)} password=madeup123 end",
        None,
        "",
    ]
    texts += [" ".join(f"w{i}" for i in range(30_000))]
    data_dir = write_corpus(
        tmp_path, texts, toxic={doc_id: int(doc_id < 60) for doc_id in range(10, 250)}
    )
    docs = queries.read(spark, data_dir, "documents")
    null_id_df = create_df(
        spark, [(None, "no id", None, None, None)], docs.schema.toDDL()
    )
    docs = (
        docs.union(null_id_df)
        .union(docs.filter("doc_id = 200"))
        .selectExpr("*", "1 AS score", "2 AS length")
    )

    expected_dtypes, dropped_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, data_dir))
        dropped_ids[name] = {
            doc_id
            for (doc_id,) in collect_tuples(
                docs.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        }
        assert output_df.dtypes == expected_dtypes
        docs = output_df
    assert dropped_ids == {
        "toxicity": set(range(60)),
        "exact_dedup": {100, 200, 303, None},
        "jaccard_join": {301},
        "secret_scan": set(),
    }

    final_texts = dict(collect_tuples(docs.select("doc_id", "text")))
    assert {
        doc_id: text[-14:]
        for doc_id, text in final_texts.items()
        if text != texts[doc_id]
    } == {302: "[REDACTED] end"}
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_BPE))
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert dict(collect_tuples(packed_df.groupBy("doc_id").sum("length"))) == {
        doc_id: len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        for doc_id, text in final_texts.items()
    }


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0
