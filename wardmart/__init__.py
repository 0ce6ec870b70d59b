"""wardmart: a hospital data warehouse on Spark, from landed CSV files to KPIs."""

from wardmart.jobs.build import full_build
from wardmart.policy import Policy
from wardmart.session import get_session
from wardmart.warehouse import Warehouse

__all__ = ["Policy", "Warehouse", "full_build", "get_session"]
