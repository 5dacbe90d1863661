"""Random strings in corpora that hold no known credentials. All texts are made up for the test."""

from playloom.llm import secrets


def test_random_strings_are_found_without_known_credentials(spark):
    docs = spark.createDataFrame([("export TOKEN_A ghp_x7Kq2ZtV9mWb4RjL8sPd6GhN1cYf3Ue5",), ("see internationalization_settings",)], "text string")
    found = secrets.find_secrets(docs, secrets.fit_random_strings(secrets.sample_strings(docs))).collect()
    assert {r.text[:3]: [s.kind for s in r.secrets] for r in found} == {"exp": ["random"], "see": []}
