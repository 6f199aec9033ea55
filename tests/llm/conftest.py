import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_edge_case_documents, table


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    """Write the edge-case documents with a source column, plus a benchmark that overlaps some of them."""
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = make_edge_case_documents()
    source_names = ("hot", "hot", "Z", "é", chr(0x1F600), chr(0xFFFF), None)
    sources = [
        source_names[i % len(source_names)] if i > 2 else "blank"
        for i in range(len(rows))
    ]
    pq.write_table(
        table(rows).append_column("source", pa.array(sources)),
        data_dir / "documents.parquet",
    )
    words = rows[11][1].split()
    excerpts = [
        ", ".join(words[5:30]),
        " ".join(words[20:29]),
        " ".join(words[-10:]),
        " ".join(words[40:49]) + " not",
    ]
    items = [
        *zip((9, 10, 100, 7), excerpts),
        (9, "ONE two"),
        (3, "one"),
        (3, "one"),
        (None, "ab"),
        (4, None),
        (5, "?!"),
    ]
    pq.write_table(
        table(items).rename_columns(["item_id", "text"]), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def sample_folder(sample):
    return sample.folder


@pytest.fixture(params=["odd_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)
