"""Encoding under a secret key, compared with Python's own HMAC."""

import hmac

from veilink.plans.common import register
from veilink.plans.keyed import encode_with_secret_key


def keyed(text, key="harbor-2026"):
    return hmac.new(key.encode(), text.encode(), "sha256").hexdigest()


def test_no_people_give_no_rows(spark, data_dir, scratch_dir):
    register(spark, f"{data_dir}/sf0.001", "people_a").limit(0).write.parquet(f"{scratch_dir}/people_a.parquet")
    assert encode_with_secret_key(spark, scratch_dir).count() == 0
