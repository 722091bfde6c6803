import datetime as dt
import uuid
from pyspark.sql import types as T

from skycast import workspace

HEADER = "fecha,año,mes,dia,dia_semana,dia_del_año,temp_media,temp_maxima,temp_minima,precipitacion_mm,humedad_relativa,velocidad_viento,presion_hpa,nubosidad_oktas,tipo_dia"


def _folder(spark, name):
    return f"{workspace.shared_root(spark)}/tests-sources/{name}-{uuid.uuid4().hex[:8]}"


SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType()),
                       T.StructField("ts", T.LongType()), T.StructField("part", T.StringType())])


def test_save_or_load_reuses_committed_output(spark):
    folder = _folder(spark, "saved")
    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    assert workspace.save_or_load(spark, folder, build).count() == 3
    assert workspace.save_or_load(spark, folder, build).count() == 3
    assert len(calls) == 1
