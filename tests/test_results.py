"""Test each job that has an exact result against its SQL or brute-force reference."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyshelf.jobs import JOBS
from tallyshelf.session import checkpoint
from tallyshelf.sources.mail import FILE_KEY
from tallyshelf.sources.tables import SCHEMAS
from tests.brute_force import mail
from tests.helpers import LandingZone, read_landed_rows, values


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    landing = LandingZone(tmp_path_factory.mktemp("empty"))
    for table in SCHEMAS:
        landing.add(table, [])
    return landing.dir


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected jobs concurrently, since query planning dominates on small inputs."""

    def run_job(job: str, data_dir: str):
        return checkpoint(JOBS[job](spark, data_dir))

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_items = [item for item in module_items if "results" in item.fixturenames]
    cases = [
        (item.callspec.params["job"], item.callspec.params["data"])
        for item in selected_items
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (job, dataset): pool.submit(run_job, job, request.getfixturevalue(dataset))
            for job, dataset in cases
        }
        pool.shutdown(cancel_futures=True)


def test_every_attachment_is_either_read_or_skipped(spark, rough_dir):
    messages = read_landed_rows(rough_dir, "mail_messages")
    read_keys = {
        tuple(file[name] for name in FILE_KEY) for file in mail.readable_files(messages)
    }
    skipped_keys = set(values(JOBS["mail_skipped_files"](spark, rough_dir), *FILE_KEY))
    attachment_keys = {
        (part["message_id"], part["position"])
        for part in mail.iter_attachments(messages)
    }
    assert not read_keys & skipped_keys
    unreadable_keys = {
        (message["message_id"], 0)
        for message in messages
        if not mail.parse_payload(message)
    }
    assert unreadable_keys
    assert {
        key[:2] for key in read_keys | skipped_keys
    } == attachment_keys | unreadable_keys
