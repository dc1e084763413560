"""Sinks: the workspace layout, table writers, raw CSV landing and JDBC export."""

from statmart.sinks.workspace import Workspace, workspace_for

__all__ = ["Workspace", "workspace_for"]
