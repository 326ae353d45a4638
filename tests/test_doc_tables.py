"""Documentation-table jobs on pages written for the test (made up, with the awkward cases of real pages)."""

from datetime import date, datetime

from skyshelf.providers import aws, azure, gcp

D = date(2025, 1, 1)
SCHEMA = "page_id bigint, provider string, url string, snapshot_date date, fetched_at timestamp, html string"

AWS_PAGE = """<table><tr><td>x.large</td><td>a</td><td>b</td><td>1 / 1</td></tr></table>
<h2>Instance store specifications</h2>
<table><tr><th>Type</th><th>Volumes</th><th>Kind</th><th>Read / Write</th></tr>
<tr><td>i5d.large<sup>1</sup></td><td>1 x 475</td><td>NVMe</td><td>38,892 / 19,446</td></tr>
<tr><td>p4.48xlarge</td><td>3 x 1425</td><td>NVMe</td><td>3,322,176</td></tr>
<tr><td>h1.large</td><td>1 x 475</td><td>NVMe</td><td>N/A</td></tr>
<tr><td>d1.large</td><td>1 x 475</td><td>NVMe</td><td></td></tr>
<tr><td>e1.large</td><td>EBS</td></tr>
<tr><td>i5d.large</td><td>1 x 475</td><td>NVMe</td><td>40,000 / 20,000</td></tr></table>
<table><tr><td>z.large</td><td>a</td><td>b</td><td>9 / 9</td></tr></table>"""


def test_aws_storage_iops(spark):
    pages = spark.createDataFrame([(1, "aws", "u", D, datetime(2025, 1, 1), AWS_PAGE)], SCHEMA)
    out = {r.instance: (r.read_iops, r.write_iops) for r in aws.storage_iops(pages).collect()}
    assert out == {"i5d.large": (40000, 20000), "p4.48xlarge": (3322176, 3322176), "d1.large": (None, None)}


GCP_PAGE = """<h2>Series</h2><table>
<tr><th colspan='3'>Machine</th><th colspan='2'>Network</th></tr>
<tr><th>Machine types</th><th>vCPUs</th><th>Memory</th><th>Maximum egress bandwidth (Gbps)</th>
<th>Tier_1 egress bandwidth (Gbps)</th></tr>
<tr><td>n2-standard-4</td><td>4</td><td>16</td><td>10</td><td>N/A</td></tr>
<tr><td>t2a-highmem-96<br>t2d-highmem-96</td><td>96</td><td>384</td><td>Up to 10</td><td>1,200</td></tr>
<tr><td>short</td><td>1</td></tr></table>
<table><tr><th>Name</th><th>Price</th></tr><tr><td>n2-standard-4</td><td>5</td></tr></table>"""


def test_gcp_network_bandwidth(spark):
    pages = spark.createDataFrame([(1, "gcp", "u", D, datetime(2025, 1, 1), GCP_PAGE)], SCHEMA)
    out = {r.machine_type: (r.default_gbps, r.tier1_gbps) for r in gcp.network_bandwidth(pages).collect()}
    assert out == {"n2-standard-4": (10.0, None), "t2a-highmem-96": (10.0, 1200.0), "t2d-highmem-96": (10.0, 1200.0)}


AZURE_PAGE = """<table><tr><th>Size Name</th><th>vCPU</th><th>Max network bandwidth (Mb/s)</th></tr>
<tr><td>Standard_D2s_v5</td><td>2</td><td>12,500</td></tr>
<tr><td>D4s_v5</td><td>4</td><td>12,500</td></tr>
<tr><td>Standard_D8s_v5</td><td>8</td><td>n/a</td></tr></table>
<table><tr><th>Size</th><th>vCPU</th></tr><tr><td>Standard_E2_v5</td><td>2</td></tr></table>"""


def test_azure_network_bandwidth(spark):
    pages = spark.createDataFrame([(1, "azure", "a", D, datetime(2025, 1, 1), AZURE_PAGE)], SCHEMA)
    out = {r.size: r.net_gbitps for r in azure.network_bandwidth(pages).collect()}
    assert out == {"D2s_v5": 12.5}


STACKIT_PAGE = """<h2>CPU</h2><table><tr><th>Flavor family</th><th>CPU</th><th>Deprecated</th></tr>
<tr><td>c1i, t1i</td><td>Intel Xeon (Ice Lake)</td><td>no</td></tr>
<tr><td>m1a</td><td>AMD EPYC (Milan)</td><td> Yes </td></tr><tr><td>AMD EPYC (Genoa)</td><td>no</td></tr></table>
<h2>Disk</h2><table><tr><th>Family</th><th>Flavor</th><th>Disk (GB)</th></tr>
<tr><td>s1a</td><td>s1a.2d</td><td>1.536</td></tr>
<tr><td>960</td></tr>
<tr><td>s1a.8d</td><td>3.840</td></tr>
<tr><td>x</td><td>y</td><td>z</td><td>w</td></tr>
<tr><td>s1a</td><td> s1a.16d </td><td>7.680</td></tr></table>"""
