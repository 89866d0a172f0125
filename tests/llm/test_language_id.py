"""Held-out accuracy on made-up languages, and evidence beside the text."""

import random

from eodlake.llm.language_id import identify_languages


def test_held_out_pages_and_other_evidence(spark):
    rng = random.Random(8)
    vocabulary = {"aa": [f"a{k}" for k in range(200)], "bb": [f"b{k}" for k in range(200)]}
    common = [f"c{k}" for k in range(50)]
    text = lambda lang, n: " ".join(rng.choices(vocabulary[lang] + common, k=n))
    labelled = spark.createDataFrame([(text(lang, 60), lang, 1) for lang in vocabulary for _ in range(50)] + [(None, "aa", 1), ("x", None, 1)], "text string, lang string, host int")
    pages, truth = [], {}
    for k in range(400):
        truth[k] = lang = rng.choice(["aa", "bb"])
        declared = lang if rng.random() < 0.9 else "aa"
        pages.append((k, f"http://{lang}.example/{k}", f"<html lang='{declared}'><script>b1 b2</script><p>{text(lang, 30)}</p>", "x"))
    # Only the host and the declaration tell these apart.
    pages += [(1000, "http://bb.example/", "<html lang='bb'><p></p>", ""), (1001, "http://aa.example/", None, ""), (1002, None, None, ""), (None, "", "", "")]
    truth |= {1000: "bb", 1001: "aa"}
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, lang string")
    found = identify_languages(frame, labelled).collect()
    assert len(found) == len(pages)
    assert all(r.lang == truth[r.page_id] for r in found if r.page_id in truth)
    assert all(0 < r.probability <= 1 for r in found)
    assert identify_languages(frame, labelled.limit(0)).where("lang IS NULL").count() == len(pages)
    assert identify_languages(frame.limit(0), labelled).count() == 0
