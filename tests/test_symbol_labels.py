"""Symbol labels for encoding are sent to the JVM in bulk and arrive unchanged."""

from wickline.learning.preparation import InputForm, ModelInputs, Preparation


def test_encoding_many_symbols_avoids_per_symbol_py4j_calls(spark, monkeypatch):
    symbols = [
        " ",
        "a\r\nb",
        "\\n",
        "É|,<>",
        "\U0001f680",
        *(f"C{i}" for i in range(5000)),
    ]
    df = spark.sql("SELECT 'C1' AS symbol")
    client = spark.sparkContext._gateway._gateway_client
    original_send, calls = client.send_command, []

    def record_and_send(command, *args, **kwargs):
        calls.append(command[0])
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", record_and_send)
    stages = Preparation(symbols, "C1", ModelInputs(), 9, 1).stages(
        df, InputForm.FILLED
    )
    # Ignore Py4J memory commands ("m"), which only release objects on Python garbage collection.
    assert len(calls) - calls.count("m") < 1000
    assert list(stages[1].labelsArray[0]) == symbols
