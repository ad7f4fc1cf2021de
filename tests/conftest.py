import os
import time

import pytest

os.environ.setdefault("TZ", "UTC")
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from eligo.session import local_session

    root = str(tmp_path_factory.mktemp("checkpoints"))
    session = local_session(checkpoint_dir=root)
    yield session
    session.stop()
