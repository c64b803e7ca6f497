"""The analyses, grouped by business area. Each public function takes an
``OrderTables`` bundle (or ``spark, folder``) and returns a lazy DataFrame."""
