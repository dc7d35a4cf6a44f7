"""Sources: the XML exports, the CRM contact export and spreadsheet workbooks."""
